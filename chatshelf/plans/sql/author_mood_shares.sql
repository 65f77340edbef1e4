-- uses: sentiment_report
SELECT author, positive_share, neutral_share, negative_share FROM sentiment_report

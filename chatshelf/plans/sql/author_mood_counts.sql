-- uses: sentiment_report
SELECT author, positive, neutral, negative FROM sentiment_report

-- uses: classify_sentiment
SELECT author, created_at, sentiment, sentiment_label FROM classify_sentiment

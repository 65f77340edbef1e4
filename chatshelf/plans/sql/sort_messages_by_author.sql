-- uses: clean_messages
SELECT row_number() OVER (ORDER BY author NULLS LAST, created_at NULLS LAST, id) AS place, * FROM clean_messages

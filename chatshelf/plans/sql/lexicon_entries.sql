-- uses: word_lists
SELECT word FROM word_lists WHERE list_name = 'profanity'

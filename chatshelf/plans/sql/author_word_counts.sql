-- uses: author_hit_rates
SELECT author, words FROM author_hit_rates

-- uses: author_hit_rates
SELECT author, hits FROM author_hit_rates

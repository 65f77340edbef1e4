-- uses: author_hit_rates
SELECT
    *,
    row_number() OVER (ORDER BY hits DESC, author) AS hits_place,
    row_number() OVER (ORDER BY rate DESC NULLS LAST, author) AS rate_place
FROM author_hit_rates

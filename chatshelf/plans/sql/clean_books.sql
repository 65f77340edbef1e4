WITH trimmed AS (
    SELECT book_id, regexp_replace(COLUMNS(* EXCLUDE (book_id)), '^[${space}]+|[${space}]+$', '', 'g') FROM books
),
typed AS (
    SELECT
        book_id,
        book_title,
        coalesce(nullif(book_author, ''), 'unknown') AS book_author,
        CASE WHEN regexp_full_match(pub_year, '[0-9]{4}') AND pub_year BETWEEN '1450' AND '2025'
            THEN try_cast(pub_year AS INTEGER)
        END AS pub_year,
        coalesce(nullif(publisher, ''), 'unknown') AS publisher
    FROM trimmed
    WHERE book_id IS NOT NULL AND book_title != ''
)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY book_title, book_author, pub_year NULLS LAST, publisher) = 1

WITH tags AS (
    SELECT
        url,
        fetched_at,
        list_filter(
            regexp_extract_all(
                regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script', '', 'g'),
                '(?i)<meta\s(?:"[^"]*"|''[^'']*''|[^>"''])*>'
            ),
            lambda tag: regexp_matches(tag, '\s(?i:property)\s*=\s*("og:image"|''og:image''|og:image[\s>])')
        )[1] AS tag
    FROM link_pages
    WHERE http_status = 200
),
escaped AS (
    SELECT
        *,
        regexp_extract_all(tag, '(?i)\scontent\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)[1] AS quoted,
        CASE WHEN quoted[1] IN ('"', '''') THEN quoted[2:-2] ELSE quoted END AS value
    FROM tags
)
SELECT
    url,
    fetched_at,
    array_to_string(list_transform(regexp_extract_all(value, '(?s)&#?\w+;|.|^$'), lambda piece: CASE
        WHEN regexp_full_match(piece, '&#(\d+|[xX][0-9a-fA-F]+);') THEN chr(('0' || lower(piece[3:-2]))::INTEGER)
        ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}[piece], piece)
    END), '') AS gif_url
FROM escaped

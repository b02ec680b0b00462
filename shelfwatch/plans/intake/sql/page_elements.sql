-- Every element of every page, as a browser writes it: its span of tokens, its text and its ancestors' tags.
WITH split AS (
    SELECT page_id,
           regexp_extract_all(regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g'), '<[^>]*>|[^<]+')
               AS tokens
    FROM result_pages
), tokens AS (
    SELECT page_id, place, regexp_extract(token, '^</?(\w+)', 1) AS tag, starts_with(token, '</') AS closes,
           replace(replace(replace(replace(token, '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
               AS decoded
    FROM (SELECT page_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split)
), tags AS (
    SELECT *, sum(if(closes, -1, 1)) OVER (PARTITION BY page_id, tag ORDER BY place) + closes::INTEGER AS depth
    FROM tokens
    WHERE tag != ''
), spans AS (
    SELECT *, lead(place) OVER (PARTITION BY page_id, tag, depth ORDER BY place) AS stop
    FROM tags
    QUALIFY NOT closes
), elements AS (
    SELECT page_id, tag, place, stop, decoded AS start_tag,
           (SELECT coalesce(string_agg(t.decoded, '' ORDER BY t.place), '')
            FROM tokens t
            WHERE t.page_id = spans.page_id AND t.tag = '' AND t.place BETWEEN spans.place AND spans.stop) AS text,
           (SELECT string_agg(o.decoded, '' ORDER BY o.place)
            FROM spans o
            WHERE o.page_id = spans.page_id AND o.place < spans.place AND spans.place < o.stop) AS path
    FROM spans
)
SELECT *, string_split(regexp_extract(start_tag, ' class="([^"]*)"', 1), ' ') AS classes,
       regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
FROM elements

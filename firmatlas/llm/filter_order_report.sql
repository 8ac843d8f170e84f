WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text), 'C', ''),
               if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')
           ) AS fails
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
    SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), fates AS (
    SELECT *, contains(fails, filter_order[step]) AS failing,
           length(translate(fails, left(filter_order, step - 1), '')) < length(fails) AS gone
    FROM judged, orders
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT failing AND NOT gone) AS kept,
       count(*) FILTER (failing AND NOT gone) AS removed,
       count(*) FILTER (failing AND gone) AS redundant,
       count(*) FILTER (fails = filter_order[step]) AS unique_fails,
       count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
       count(*) FILTER (failing AND NOT gone AND toxic) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM fates
GROUP BY part, filter_order, step

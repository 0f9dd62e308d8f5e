-- needs: unpivot_weeks
-- One date format per file, chosen from its cells, and the date of every distinct label.
WITH lc AS (
    SELECT sheet_id, week_raw, count(*) AS cells FROM unpivot_weeks GROUP BY sheet_id, week_raw
), p AS (
    SELECT *,
           CASE WHEN regexp_full_match(week_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(week_raw, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d0,
           CASE WHEN regexp_full_match(week_raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(week_raw, '%Y-%m-%d') AS DATE) END AS d1,
           CASE WHEN regexp_full_match(week_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(week_raw, '%m/%d/%Y') AS DATE) END AS d2,
           CASE WHEN regexp_full_match(week_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
                THEN CAST(try_strptime(regexp_replace(week_raw, '/([0-9]{2})$', '/20\1'), '%m/%d/%Y') AS DATE) END AS d3
    FROM lc
), f AS (
    SELECT sheet_id, sum(cells) AS total,
           sum(CASE WHEN d0 IS NOT NULL THEN cells ELSE 0 END) AS ok0,
           sum(CASE WHEN d1 IS NOT NULL THEN cells ELSE 0 END) AS ok1,
           sum(CASE WHEN d2 IS NOT NULL THEN cells ELSE 0 END) AS ok2,
           sum(CASE WHEN d3 IS NOT NULL THEN cells ELSE 0 END) AS ok3
    FROM p GROUP BY sheet_id
), c AS (
    SELECT sheet_id,
           CASE WHEN (total - ok0) * 2 <= total THEN 0
                WHEN (total - ok1) * 2 <= total THEN 1
                WHEN (total - ok2) * 2 <= total THEN 2
                WHEN (total - ok3) * 2 <= total THEN 3
                WHEN ok0 = greatest(ok0, ok1, ok2, ok3) THEN 0
                WHEN ok1 = greatest(ok0, ok1, ok2, ok3) THEN 1
                WHEN ok2 = greatest(ok0, ok1, ok2, ok3) THEN 2
                ELSE 3 END AS chosen
    FROM f
)
SELECT p.sheet_id, p.week_raw,
       [p.d0, p.d1, p.d2, p.d3][c.chosen + 1] AS week_start_date,
       ['YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DD', 'M/D/YYYY', 'M/D/YY'][c.chosen + 1] AS date_format
FROM p JOIN c ON p.sheet_id = c.sheet_id

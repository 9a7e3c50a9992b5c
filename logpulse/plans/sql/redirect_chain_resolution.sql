-- Root and depth of every redirect follow-up, following links recursively.
WITH RECURSIVE r AS (SELECT DISTINCT request_id, follows_id, status_code FROM access_requests),
walk(start_id, cur, depth, all_redirects, path) AS (
  SELECT f.request_id, p.request_id, 1, p.status_code BETWEEN 300 AND 399, [f.request_id, p.request_id]
  FROM r f JOIN r p ON p.request_id = f.follows_id
  UNION ALL
  SELECT w.start_id, p.request_id, w.depth + 1, w.all_redirects AND p.status_code BETWEEN 300 AND 399,
         list_append(w.path, p.request_id)
  FROM walk w JOIN r c ON c.request_id = w.cur JOIN r p ON p.request_id = c.follows_id
  WHERE NOT list_contains(w.path, p.request_id)
),
ends AS (
  SELECT w.*, c.follows_id IS NULL OR c.follows_id NOT IN (SELECT request_id FROM r) AS at_root
  FROM walk w JOIN r c ON c.request_id = w.cur
)
SELECT f.request_id,
       e.cur AS root_id,
       CAST(CASE WHEN f.follows_id NOT IN (SELECT request_id FROM r) THEN 0 ELSE e.depth END AS INTEGER) AS depth,
       e.all_redirects
FROM r f LEFT JOIN ends e ON e.start_id = f.request_id AND e.at_root
WHERE f.follows_id IS NOT NULL

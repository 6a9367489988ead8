-- A listing is open, in its newest version, from a sighting until the next whole extract that lacks it.
WITH sightings AS (
    SELECT DISTINCT load_id, own_id, cursor_at FROM page_items WHERE feed = 'listings_full' AND reason IS NULL
), extracts AS (
    SELECT load_id, CASE WHEN load_id NOT IN (SELECT load_id FROM sightings) THEN 'refused'
                         WHEN bool_and(complete) THEN 'applied' ELSE 'incomplete' END AS outcome
    FROM audited_polls
    WHERE feed = 'listings_full'
    GROUP BY load_id
), timeline AS (
    SELECT *, count(*) FILTER (outcome = 'applied' AND cursor_at IS NULL) OVER earlier AS absences
    FROM extracts CROSS JOIN (SELECT DISTINCT own_id FROM sightings) LEFT JOIN sightings USING (load_id, own_id)
    WINDOW earlier AS (PARTITION BY own_id ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), steps AS (
    SELECT load_id, cursor_at AS seen, max(cursor_at) OVER earlier AS held
    FROM timeline
    WINDOW earlier AS (PARTITION BY own_id, absences ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT load_id, started_at AS extracted_at, outcome, count(seen) AS listings,
           count(seen) FILTER (held IS NULL) AS inserted, count(*) FILTER (seen > held) AS changed,
           count(held) FILTER (seen IS NULL AND outcome = 'applied') AS closed
    FROM extracts JOIN utc_runs USING (load_id) LEFT JOIN steps USING (load_id)
    GROUP BY ALL
)
SELECT *, (sum(inserted - closed) OVER so_far)::BIGINT AS open_rows,
       (sum(inserted + changed) OVER so_far)::BIGINT AS history_rows
FROM counted
WINDOW so_far AS (ORDER BY load_id)

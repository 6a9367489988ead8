SELECT page_id, item_no, feed, load_id, reason FROM page_items WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, 0, feed, load_id, if(body IS NULL, 'no_body', 'unreadable_body')
FROM feed_pages
WHERE page_id NOT IN (SELECT page_id FROM readable_pages)

-- Message ids delivered more than once.
SELECT message_id, count(*) AS deliveries, min(publish_time) AS first_publish, max(publish_time) AS last_publish,
       count(DISTINCT payload) = 1 AND count(payload) = count(*) AS same_payload
FROM log_messages GROUP BY message_id HAVING count(*) >= 2

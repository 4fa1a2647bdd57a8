-- Requests whose acknowledgement and number of log records disagree.
SELECT request_id, round_id, player_id, status,
       CASE WHEN status = 202 AND records = 0 THEN 'lost' WHEN status = 202 THEN 'repeated' ELSE 'unacknowledged' END AS outcome,
       records
FROM (SELECT d.*, (SELECT count(*) FROM traced_log t WHERE t.request_id = d.request_id) AS records FROM deliveries d)
WHERE CASE WHEN status = 202 THEN records <> 1 ELSE records > 0 END

-- Each agent's latest ping (ties by highest id) and distinct ping count.
WITH p AS (SELECT DISTINCT * FROM agent_pings)
SELECT agent_id, arg_max(lat, (recorded_at, id)) AS lat, arg_max(lng, (recorded_at, id)) AS lng,
       max(recorded_at) AS recorded_at, COUNT(DISTINCT id) AS pings
FROM p GROUP BY agent_id

SELECT
    endpoint,
    team_id,
    count(DISTINCT request_id) AS requests,
    count(data) AS pages,
    coalesce(sum(len(data)), 0)::BIGINT AS records,
    count(response_id) - count(data) AS skipped_pages,
    requests - count(DISTINCT request_id) FILTER (data IS NOT NULL) AS empty_requests
FROM api_requests
LEFT JOIN (${visited_pages}) USING (request_id)
GROUP BY endpoint, team_id

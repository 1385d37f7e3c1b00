SELECT
    to_timestamp(floor(epoch_us(fetched_at) / 3600000000) * 3600) AS hour_start,
    endpoint,
    count(*) AS responses,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (coalesce(http_status NOT IN (200, 429), true)) AS failed,
    count(*) FILTER (http_status = 200 AND data IS NULL) AS unusable,
    coalesce(sum(len(data)), 0)::BIGINT AS records
FROM (${envelopes})
JOIN api_requests USING (request_id)
GROUP BY hour_start, endpoint

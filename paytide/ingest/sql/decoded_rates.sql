WITH objects AS (
    -- DuckDB's parser forgives NaN, Infinity and trailing commas; strict JSON does not.
    SELECT *,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
            )
        THEN msg_value END AS body
    FROM rate_messages
), sent AS (
    SELECT *, json_keys(body) AS keys, body ->> 'taux' AS number, body ->> 'timestamp' AS time_text
    FROM objects
), typed AS (
    SELECT *,
        if('devise_source' IN keys, body ->> 'devise_source', 'XOF') AS base,
        if('devise_cible' IN keys, body ->> 'devise_cible', 'USD') AS quote,
        if('source' IN keys, body ->> 'source', 'Kafka') AS source,
        CASE WHEN regexp_full_match(number, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN TRY_CAST(round(TRY_CAST(number AS DECIMAL(38, 30)), 6) AS DECIMAL(10, 6))
        END AS rate,
        CASE
            WHEN 'timestamp' NOT IN keys THEN received_at
            WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            ) AND time_text NOT LIKE '0000%' THEN TRY_CAST(time_text AS TIMESTAMP)
        END AS collected_at
    FROM sent
)
SELECT * EXCLUDE (body, keys, number, time_text),
    CASE
        WHEN body IS NULL THEN 'bad_json'
        WHEN number IS NULL OR ('timestamp' IN keys AND time_text IS NULL) THEN 'missing_field'
        WHEN rate IS NULL THEN 'bad_rate'
        WHEN collected_at IS NULL THEN 'bad_time'
        WHEN length(base) > 3 OR length(quote) > 3 OR length(source) > 50 THEN 'too_long'
    END AS reason
FROM typed

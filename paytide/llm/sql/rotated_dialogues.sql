-- For conversations that fit in one part.
WITH turns AS (
  SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS text
  FROM conversations
), views AS (
  SELECT t.*, perspective,
    replace(replace(text, '<|im_start|>', '< |im_start|>'), '<|im_end|>', '< |im_end|>')
      || '<|im_end|>' AS body,
    '<|im_start|>' || CASE speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
      ELSE 'user name=' || regexp_replace(speaker, '\s+', '_', 'g') END
      || chr(10) || body || chr(10) AS piece
  FROM turns t JOIN (
    SELECT DISTINCT conv_id, speaker AS perspective FROM turns WHERE speaker <> 'system'
  ) p ON p.conv_id IS NOT DISTINCT FROM t.conv_id
), laid_out AS (
  SELECT *, sum(length(piece)) OVER (
    PARTITION BY conv_id, perspective ORDER BY turn NULLS LAST, speaker, text) - 1 AS last
  FROM views
)
SELECT conv_id, 0::BIGINT AS part, perspective, count(*) AS n_turns,
  string_agg(piece, '' ORDER BY last) AS text,
  string_agg((last - length(body)) || ':' || last, ',' ORDER BY last)
    FILTER (speaker = perspective) AS mask
FROM laid_out GROUP BY conv_id, perspective

WITH lines AS (
  SELECT name, seq, vers FROM version_index QUALIFY row_number() OVER (PARTITION BY name, seq) = 1
)
SELECT name, seq, vers, CASE WHEN name IS NULL OR name = '' THEN 'empty name' ELSE 'bad version' END AS reason
FROM lines
WHERE name IS NULL OR name = '' OR vers IS NULL
  OR NOT regexp_matches(split_part(vers, '+', 1), '^[0-9]+\.[0-9]+\.[0-9]+(-(?s:.+))?$')

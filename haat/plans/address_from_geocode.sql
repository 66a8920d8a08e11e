-- Address fields from stored reverse-geocoder replies carried by address adds.
WITH r AS (
  SELECT * FROM app_requests WHERE kind = 'address' QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM r
), g AS (
  SELECT seq, json_extract(b, '$.geocode.address') AS a FROM v
  WHERE b IS NOT NULL AND json_extract_string(b, '$.op') = 'add' AND json_type(json_extract(b, '$.geocode.address')) = 'OBJECT'
), f AS (
  SELECT seq,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.road')) = 'VARCHAR' THEN json_extract_string(a, '$.road') END, '') AS road,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.neighbourhood')) = 'VARCHAR' THEN json_extract_string(a, '$.neighbourhood') END, '') AS neighbourhood,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.suburb')) = 'VARCHAR' THEN json_extract_string(a, '$.suburb') END, '') AS suburb,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.city')) = 'VARCHAR' THEN json_extract_string(a, '$.city') END, '') AS city,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.town')) = 'VARCHAR' THEN json_extract_string(a, '$.town') END, '') AS town,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.village')) = 'VARCHAR' THEN json_extract_string(a, '$.village') END, '') AS village,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.county')) = 'VARCHAR' THEN json_extract_string(a, '$.county') END, '') AS county,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.state_district')) = 'VARCHAR' THEN json_extract_string(a, '$.state_district') END, '') AS state_district,
         NULLIF(CASE WHEN json_type(json_extract(a, '$.postcode')) = 'VARCHAR' THEN json_extract_string(a, '$.postcode') END, '') AS postcode
  FROM g
)
SELECT seq, concat_ws(', ', road, neighbourhood, suburb) AS line1,
       COALESCE(city, town, village, county, 'Mundargi') AS city,
       COALESCE(county, state_district, 'Gadag') AS district,
       COALESCE(postcode, '') AS postcode
FROM f

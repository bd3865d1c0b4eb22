-- The elements of each stored text that is a JSON array of objects.
SELECT text, unnest(json_extract(document, '$[*]')) AS item
FROM stored_json
WHERE list_has_all(['OBJECT'], json_type(document, '$[*]'))

-- Species code and name of every image through the training dictionary.
WITH ann AS (
  SELECT img_id, img_filename, species,
         CASE WHEN species IS NULL THEN NULL WHEN list_has_any(string_split(species, '_'), ['albatross', 'auklet', 'cormorant', 'frigatebird', 'fulmar', 'gull', 'jaeger', 'kittiwake', 'pelican', 'puffin', 'tern', 'gadwall', 'grebe', 'mallard', 'merganser', 'guillemot', 'loon']) THEN 0 ELSE 1 END::INTEGER AS birdtype,
         split
  FROM (SELECT m.img_id, m.img_filename, nullif(lower(split_part(split_part(m.img_filename, '/', 1), '.', 2)), '') AS species, s.split
        FROM image_manifest m LEFT JOIN image_splits s USING (img_id))),
d AS (SELECT (row_number() OVER (ORDER BY first_img_id, species) - 1)::INTEGER AS code, species
      FROM (SELECT species, min(img_id) AS first_img_id FROM ann WHERE split = 1 AND species IS NOT NULL GROUP BY species))
SELECT a.img_id, d.code, d.species AS name FROM ann a LEFT JOIN d ON a.species = d.species

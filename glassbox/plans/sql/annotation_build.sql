-- Annotation table: species, bird type and split per manifest image.
WITH ann AS (
  SELECT img_id, img_filename, species,
         CASE WHEN species IS NULL THEN NULL WHEN list_has_any(string_split(species, '_'), ['albatross', 'auklet', 'cormorant', 'frigatebird', 'fulmar', 'gull', 'jaeger', 'kittiwake', 'pelican', 'puffin', 'tern', 'gadwall', 'grebe', 'mallard', 'merganser', 'guillemot', 'loon']) THEN 0 ELSE 1 END::INTEGER AS birdtype,
         split
  FROM (SELECT m.img_id, m.img_filename, nullif(lower(split_part(split_part(m.img_filename, '/', 1), '.', 2)), '') AS species, s.split
        FROM image_manifest m LEFT JOIN image_splits s USING (img_id)))
SELECT img_id, img_filename, species, birdtype, split FROM ann

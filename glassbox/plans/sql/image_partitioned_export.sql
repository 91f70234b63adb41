-- Rows exported per split and class folder.
WITH ann AS (
  SELECT img_id, img_filename, species,
         CASE WHEN species IS NULL THEN NULL WHEN list_has_any(string_split(species, '_'), ['albatross', 'auklet', 'cormorant', 'frigatebird', 'fulmar', 'gull', 'jaeger', 'kittiwake', 'pelican', 'puffin', 'tern', 'gadwall', 'grebe', 'mallard', 'merganser', 'guillemot', 'loon']) THEN 0 ELSE 1 END::INTEGER AS birdtype,
         split
  FROM (SELECT m.img_id, m.img_filename, nullif(lower(split_part(split_part(m.img_filename, '/', 1), '.', 2)), '') AS species, s.split
        FROM image_manifest m LEFT JOIN image_splits s USING (img_id)))
SELECT a.img_id, CASE WHEN a.split = 1 THEN 'train' ELSE 'test' END AS split_dir,
       CASE WHEN a.birdtype = 0 THEN 'waterbird' ELSE 'landbird' END AS class_dir,
       CASE WHEN strpos(a.img_filename, '/') > 0 THEN nullif(substring(a.img_filename, strpos(a.img_filename, '/') + 1), '') END AS name,
       f.content
FROM ann a JOIN image_files f ON f.path = 'file:/data/birds/images/' || a.img_filename

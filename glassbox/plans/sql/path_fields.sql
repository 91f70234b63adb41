-- Folder, species and base name of each file name.
SELECT img_id, split_part(img_filename, '/', 1) AS folder,
       nullif(lower(split_part(split_part(img_filename, '/', 1), '.', 2)), '') AS species,
       CASE WHEN strpos(img_filename, '/') > 0 THEN nullif(substring(img_filename, strpos(img_filename, '/') + 1), '') END AS base_name
FROM image_manifest

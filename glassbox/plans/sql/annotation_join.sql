-- Manifest images with their split flag; images missing from the split list get NULL.
SELECT m.img_id, m.img_filename, s.split
FROM image_manifest m LEFT JOIN image_splits s USING (img_id)

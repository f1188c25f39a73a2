SELECT 6 * count(*) AS row_count FROM wide_frames

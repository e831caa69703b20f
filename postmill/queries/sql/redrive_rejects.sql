WITH completed AS (
    SELECT msg_partition, msg_offset, pos, errors AS repaired_fields, post_index,
           coalesce(r.category, s.category) AS category,
           coalesce(r.unique_id, s.unique_id) AS unique_id,
           coalesce(r.title, s.title) AS title,
           coalesce(r.description, s.description) AS description,
           coalesce(r.follower_count, s.follower_count) AS follower_count,
           coalesce(r.tag_list, s.tag_list) AS tag_list,
           coalesce(r.is_image_or_video, s.is_image_or_video) AS is_image_or_video,
           coalesce(r.image_src, s.image_src) AS image_src,
           coalesce(r.downloaded, s.downloaded) AS downloaded,
           coalesce(r.save_location, s.save_location) AS save_location
    FROM json_records r JOIN source_posts s USING (post_index)
    WHERE origin = 'topic' AND errors <> '' AND (r.unique_id IS NULL OR r.unique_id = s.unique_id)
), cleaned AS (
    SELECT * REPLACE (
               clean_count(p.follower_count) AS follower_count,
               replace(p.tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', '') AS tag_list,
               replace(p.is_image_or_video, 'multi-video(story page format)', 'video')
                   AS is_image_or_video,
               replace(p.save_location, 'Local save in ', '') AS save_location
           ),
           p.is_image_or_video IN ('video', 'multi-video(story page format)') AS is_video
    FROM (SELECT * FROM completed WHERE COLUMNS(*) IS NOT NULL) p
)
SELECT msg_partition, msg_offset, pos, repaired_fields,
       category, post_index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location
FROM cleaned

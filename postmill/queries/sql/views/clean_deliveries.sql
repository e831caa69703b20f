-- Every row of the feed, cleaned. is_complete speaks of the raw fields.
SELECT * REPLACE (
           clean_count(p.follower_count) AS follower_count,
           replace(p.tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', '') AS tag_list,
           replace(p.is_image_or_video, 'multi-video(story page format)', 'video')
               AS is_image_or_video,
           replace(p.save_location, 'Local save in ', '') AS save_location
       ),
       p.is_image_or_video IN ('video', 'multi-video(story page format)') AS is_video,
       p.category IS NOT NULL
           AND p.post_index IS NOT NULL
           AND p.unique_id IS NOT NULL
           AND p.title IS NOT NULL
           AND p.description IS NOT NULL
           AND p.follower_count IS NOT NULL
           AND p.tag_list IS NOT NULL
           AND p.is_image_or_video IS NOT NULL
           AND p.image_src IS NOT NULL
           AND p.downloaded IS NOT NULL
           AND p.save_location IS NOT NULL AS is_complete
FROM post_events p

SELECT unique_id, category, title, description, follower_count, tag_list,
       is_image_or_video, is_video, image_src, downloaded, save_location
FROM (
    SELECT * REPLACE (
               clean_count(p.follower_count) AS follower_count,
               replace(p.tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e', '') AS tag_list,
               replace(p.is_image_or_video, 'multi-video(story page format)', 'video')
                   AS is_image_or_video,
               replace(p.save_location, 'Local save in ', '') AS save_location
           ),
           p.is_image_or_video IN ('video', 'multi-video(story page format)') AS is_video
    FROM (SELECT * FROM source_posts WHERE COLUMNS(*) IS NOT NULL) p
)
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY post_index DESC) = 1

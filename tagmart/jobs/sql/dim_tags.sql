-- Tag dimension: the source counter kept as the volume.
select id as tag_id, tag_name, "count" as tag_volume, excerpt_post_id, wiki_post_id from tags

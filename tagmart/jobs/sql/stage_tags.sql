-- Staged tags with renamed columns.
select id as tag_id, tag_name, "count" as questions_count, excerpt_post_id, wiki_post_id from tags

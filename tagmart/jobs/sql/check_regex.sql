-- Staged tags whose names are not lower-case ASCII tag characters.
select id as tag_id, tag_name from tags where tag_name is not null and not regexp_full_match(tag_name, '[a-z0-9+#.-]+')

-- Rows before, delta rows and rows after for the three refreshed models.
with stg as (
    select id as question_id, title, body, accepted_answer_id,
           accepted_answer_id is not null as has_accepted_answer,
           answer_count, comment_count, creation_date, favorite_count,
           last_activity_date, last_edit_date, owner_user_id, score,
           lower(tags) as tags, view_count,
           cast(length(body) as bigint) as body_length,
           cast(length(title) as bigint) as title_length,
           last_edit_date is not null as has_been_edited,
           cast(len(string_split(tags, '|')) as bigint) as tag_count
    from posts_questions
),
t as (
    select tags as raw_tags, max(creation_date) as creation_date, max(last_edit_date) as last_edit_date
    from stg where tags is not null and creation_date < timestamptz '2020-01-01 00:00:00+00' group by 1
),
m as (select max(creation_date) as mc, max(last_edit_date) as me from t),
d as (
    select tags as raw_tags, max(stg.creation_date) as creation_date, max(stg.last_edit_date) as last_edit_date
    from stg, m
    where stg.tags is not null
      and (m.mc is null or m.me is null
           or coalesce(stg.creation_date >= m.mc - interval 3 day, false)
           or coalesce(stg.last_edit_date >= m.me - interval 3 day, false))
    group by 1
),
canon_after as (select raw_tags from t union select raw_tags from d),
ft as (select question_id, creation_date, accepted_answer_id, score, view_count, answer_count, comment_count, favorite_count from stg where creation_date < timestamptz '2020-01-01 00:00:00+00'),
fm as (select max(creation_date) as mc from ft),
fd as (select question_id, creation_date, accepted_answer_id, score, view_count, answer_count, comment_count, favorite_count from stg, fm where fm.mc is null or stg.creation_date >= fm.mc - interval 3 day),
f_after as (
    select question_id from ft where not exists (select 1 from fd where fd.question_id = ft.question_id)
    union all select question_id from fd
),
dt as (select question_id, last_edit_date, creation_date from stg where creation_date < timestamptz '2020-01-01 00:00:00+00'),
dm as (select max(creation_date) as mc, max(last_edit_date) as me from dt),
ddelta as (
    select stg.question_id from stg, dm
    where dm.mc is null or dm.me is null
       or coalesce(stg.creation_date >= dm.mc - interval 3 day, false)
       or coalesce(stg.last_edit_date >= dm.me - interval 3 day, false)
),
d_after as (
    select question_id from dt where not exists (select 1 from ddelta where ddelta.question_id = dt.question_id)
    union all select question_id from ddelta
)
select 'canonical_tags' as model_name, (select count(*) from t) as rows_before,
       (select count(*) from d) as delta_rows, (select count(*) from canon_after) as rows_after
union all
select 'dim_question', (select count(*) from dt), (select count(*) from ddelta), (select count(*) from d_after)
union all
select 'fact_question', (select count(*) from ft), (select count(*) from fd), (select count(*) from f_after)

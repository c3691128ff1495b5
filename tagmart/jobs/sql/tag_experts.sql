-- The ten users with the most accepted answers for each tag.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select * from posts_answers where owner_user_id is not null qualify row_number() over (partition by id) = 1),
tagged as (
    select id, accepted_answer_id, unnest(list_distinct(list_filter(string_split(lower(tags), '|'), lambda x: x <> ''))) as tag_name
    from latest
),
totals as (
    select tag_name, owner_user_id as user_id, count(*) filter (where q.accepted_answer_id = a.id) as accepted_answers,
           coalesce(sum(score), 0) as answer_score, count(*) as answers
    from answers a join tagged q on q.id = a.parent_id group by 1, 2
),
ranked as (
    select *, row_number() over (partition by tag_name order by accepted_answers desc, answer_score desc, answers desc, user_id)
        as expert_rank from totals
)
select tag_name, expert_rank, user_id, display_name, accepted_answers, answer_score, answers
from ranked left join users on users.id = user_id where expert_rank <= 10

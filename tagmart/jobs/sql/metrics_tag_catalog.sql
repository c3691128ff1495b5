-- Every daily tag measure and both tag ratios by tag and month.
with pairs as (
    select id as question_id, accepted_answer_id, answer_count, view_count, comment_count, score, favorite_count,
           date_trunc('day', creation_date) as date_day, unnest(string_split(lower(tags), '|')) as tag_name
    from posts_questions where tags is not null
),
ftd as (
    select p.tag_name, p.date_day, l.tag_id,
           count(distinct p.question_id) as total_questions,
           cast(sum(p.answer_count) as bigint) as total_answers,
           count(*) filter (where p.accepted_answer_id is not null) as questions_with_accepted_answer,
           count(*) filter (where p.answer_count > 0) as questions_with_answers,
           cast(sum(p.view_count) as bigint) as total_views,
           cast(sum(p.comment_count) as bigint) as total_comments,
           cast(sum(p.score) as bigint) as total_score,
           cast(sum(p.favorite_count) as bigint) as total_favorites
    from pairs p left join (select tag_name, min(id) as tag_id from tags where tag_name is not null group by 1) l
      on p.tag_name = l.tag_name
    group by 1, 2, 3
)
select tag_name as tag_daily__tag_name, date_trunc('month', date_day) as metric_time__month,
       cast(sum(total_questions) as bigint) as tag_total_questions, cast(sum(total_answers) as bigint) as tag_total_answers, cast(sum(questions_with_accepted_answer) as bigint) as tag_questions_with_accepted_answer, cast(sum(questions_with_answers) as bigint) as tag_questions_with_answers, cast(sum(total_views) as bigint) as tag_total_views, cast(sum(total_comments) as bigint) as tag_total_comments, cast(sum(total_score) as bigint) as tag_total_score, cast(sum(total_favorites) as bigint) as tag_total_favorites,
       (sum(questions_with_accepted_answer)) / nullif(sum(total_questions), 0)::double as tag_acceptance_rate,
       (sum(total_answers)) / nullif(sum(total_questions), 0)::double as tag_question_to_answer_ratio
from ftd group by 1, 2 order by 1, 2

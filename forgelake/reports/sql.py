"""DuckDB reference queries over the exported tables, used by the tests to compute expected report results."""

from forgelake import defaults
from forgelake.model import sql as model
from forgelake.model.sql import (
    CURRENT_VERSIONS,
    EVENTS_WITH_LANGUAGE,
    HUMAN_EVENTS,
    json_integer,
    json_text,
)

_WEEK = "date_trunc('week', event_date)::DATE"
_MONTH = "date_trunc('month', event_date)::DATE"
_LAST_DATE = "(SELECT max(event_date) FROM silver_events)"
_STARS = "count(*) FILTER (event_type = 'WatchEvent')"

STAR_MOMENTUM = f"""
    WITH active_weeks AS (SELECT repo_id, {_WEEK} AS monday, {_STARS} AS stars FROM silver_events GROUP BY ALL)
    SELECT repo_name, this.stars AS stars_wk, earlier.stars AS stars_prev_wk,
           this.stars - ifnull(earlier.stars, 0) AS star_delta
    FROM active_weeks this
    ASOF LEFT JOIN active_weeks earlier ON earlier.repo_id = this.repo_id AND earlier.monday < this.monday
    JOIN ({CURRENT_VERSIONS}) v ON v.repo_id = this.repo_id
    WHERE this.stars > 0
    ORDER BY star_delta DESC, this.repo_id, this.monday
    LIMIT 20"""

FORK_MOMENTUM = f"""
    WITH forks AS (
        SELECT repo_id, date_trunc('week', {_LAST_DATE})::DATE - {_WEEK} AS days_back
        FROM silver_events
        WHERE event_type = 'ForkEvent'
    )
    SELECT repo_id, repo_name, count(*) FILTER (days_back = 0) AS forks_wk,
           count(*) FILTER (days_back = 7) AS forks_prev_wk, forks_wk - forks_prev_wk AS fork_delta
    FROM forks LEFT JOIN ({CURRENT_VERSIONS}) USING (repo_id)
    GROUP BY repo_id, repo_name
    HAVING forks_wk > 0
    ORDER BY fork_delta DESC, repo_id
    LIMIT 20"""

RISING_STARS = f"""
    WITH dated AS (SELECT repo_id, event_type, event_date >= {_LAST_DATE} - 7 AS is_recent FROM silver_events)
    SELECT repo_name, count(*) FILTER (event_type = 'WatchEvent' AND is_recent) AS stars_7d, {_STARS} AS stars_total,
           ((10000 * stars_7d // stars_total + 5) // 10) / 1000 AS growth_rate
    FROM dated JOIN ({CURRENT_VERSIONS}) USING (repo_id)
    GROUP BY repo_id, repo_name
    HAVING bool_or(is_recent) AND stars_total >= 20
    ORDER BY stars_7d DESC, repo_id
    LIMIT 20"""

STAR_SPIKES = """
    WITH days AS (
        SELECT repo_id, event_date, count(*) AS stars FROM silver_events WHERE event_type = 'WatchEvent' GROUP BY ALL
    )
    SELECT d.repo_id, d.event_date, d.stars,
           coalesce(sum(e.stars) FILTER (d.event_date - e.event_date BETWEEN 1 AND 7), 0)::BIGINT AS stars_prev_7d,
           sum(e.stars)::BIGINT AS stars_to_date, d.stars >= 5 AND 7 * d.stars >= 3 * stars_prev_7d AS is_spike
    FROM days d JOIN days e ON e.repo_id = d.repo_id AND e.event_date <= d.event_date
    GROUP BY d.repo_id, d.event_date, d.stars"""

LANGUAGE_SHARE = f"""
    SELECT * EXCLUDE (date_key, share_of_events),
           ((100000 * events // sum(events) OVER (PARTITION BY event_date) + 5) // 10) / 100 AS pct_of_day
    FROM ({model.LANGUAGE_TRENDS})
    ORDER BY event_date, events DESC, language"""

LANGUAGE_WEEKLY_SHIFT = f"""
    WITH counted AS (SELECT {_WEEK} AS week_start, language, count(*) AS n FROM ({EVENTS_WITH_LANGUAGE}) GROUP BY ALL),
    pairings AS (
        SELECT week_start, unnest((SELECT list(DISTINCT language) FROM counted)) AS language
        FROM (SELECT DISTINCT week_start FROM counted)
    ), shares AS (
        SELECT week_start, language, coalesce(n, 0) AS events, events / sum(n) OVER (PARTITION BY week_start) AS share
        FROM pairings LEFT JOIN counted USING (week_start, language)
    )
    SELECT s.*, s.share - p.share AS share_change,
           (rank() OVER (PARTITION BY s.week_start ORDER BY s.events DESC))::INTEGER AS week_rank
    FROM shares s LEFT JOIN shares p ON p.language = s.language AND p.week_start = s.week_start - 7"""

LANGUAGE_MIGRATION = f"""
    WITH main AS (
        SELECT actor_id, {_MONTH} AS month_start, language
        FROM ({EVENTS_WITH_LANGUAGE})
        WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND actor_id IS NOT NULL AND NOT is_bot
        GROUP BY actor_id, month_start, language
        QUALIFY row_number() OVER (PARTITION BY actor_id, month_start ORDER BY count(*) DESC, language) = 1
    )
    SELECT b.month_start, a.language AS from_language, b.language AS to_language, count(*) AS actors
    FROM main a JOIN main b ON b.actor_id = a.actor_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY ALL"""

TOPIC_TRENDS = f"""
    WITH listed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload -> '$.pull_request.base.repo.topics' END AS topics
        FROM silver_events
        WHERE event_type = 'PullRequestEvent'
    ), newest AS (
        SELECT repo_id, last(topics ORDER BY created_at, event_id) AS topics
        FROM listed
        WHERE json_type(topics) = 'ARRAY'
        GROUP BY repo_id
    ), topics AS (
        SELECT DISTINCT repo_id, lower(trim(topic, ' ')) AS topic
        FROM (SELECT repo_id, unnest(json_extract_string(topics, '$[*]')) AS topic FROM newest)
        WHERE trim(topic, ' ') <> ''
    ), with_topics AS (
        SELECT repo_id, {_WEEK} AS week_start, count(*) OVER (PARTITION BY week_start) AS week_events
        FROM silver_events SEMI JOIN topics USING (repo_id)
    )
    SELECT week_start, topic, count(DISTINCT repo_id) AS active_repos, count(*) AS events,
           count(*) / week_events AS share_of_events
    FROM with_topics JOIN topics USING (repo_id)
    GROUP BY week_start, topic, week_events"""

CONTRIBUTOR_COHORTS = f"""
    WITH humans AS (
        SELECT actor_id, date_diff('month', DATE '{defaults.COHORT_MONTH}', first_seen_date) AS months_late
        FROM ({model.ACTORS})
        WHERE NOT is_bot
    )
    SELECT repo_id, count(DISTINCT actor_id) FILTER (months_late = 0) AS new_contributors,
           count(DISTINCT actor_id) FILTER (months_late < 0) AS returning_contributors
    FROM silver_events JOIN humans USING (actor_id)
    GROUP BY repo_id
    ORDER BY count(DISTINCT actor_id) FILTER (months_late <= 0) DESC, repo_id
    LIMIT 20"""

CONTRIBUTOR_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT actor_id, {_WEEK} AS monday, min({_WEEK}) OVER (PARTITION BY actor_id) AS cohort_week
        FROM ({HUMAN_EVENTS})
    ), offsets AS (
        SELECT cohort_week, cohort_size, unnest(range(({_LAST_DATE} - cohort_week) // 7 + 1))::INTEGER AS week_offset
        FROM (SELECT cohort_week, count(DISTINCT actor_id) AS cohort_size FROM active GROUP BY cohort_week)
    )
    SELECT o.cohort_week, week_offset, cohort_size, count(actor_id) AS active_actors,
           count(actor_id) / cohort_size AS retention
    FROM offsets o LEFT JOIN active a ON a.cohort_week = o.cohort_week AND a.monday = o.cohort_week + 7 * week_offset
    GROUP BY o.cohort_week, week_offset, cohort_size"""

REPO_MONTHLY_CONTRIBUTORS = f"""
    WITH active AS (SELECT DISTINCT repo_id, actor_id, {_MONTH} AS month_start FROM ({HUMAN_EVENTS})), histories AS (
        SELECT *, list(month_start) OVER (PARTITION BY repo_id, actor_id) AS months FROM active
    )
    SELECT repo_id, month_start, count(*) AS contributors,
           count(*) FILTER (list_min(months) = month_start) AS new_to_repo,
           count(*) FILTER (list_min(months) < month_start) AS returning_to_repo,
           count(*) FILTER (list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE)) AS retained
    FROM histories
    GROUP BY repo_id, month_start"""

BUS_FACTOR = f"""
    WITH ranked AS (
        SELECT repo_id, actor_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY repo_id) AS in_all,
               row_number() OVER by_activity AS place, sum(count(*)) OVER by_activity AS so_far
        FROM ({HUMAN_EVENTS})
        GROUP BY repo_id, actor_id
        WINDOW by_activity AS (PARTITION BY repo_id ORDER BY count(*) DESC, actor_id)
    )
    SELECT repo_id, sum(n)::BIGINT AS human_events, count(*) AS contributors,
           min(place) FILTER (2 * so_far >= in_all) AS bus_factor, arg_min(actor_id, place) AS top_actor_id,
           max(n) / sum(n) AS top_actor_share
    FROM ranked
    GROUP BY repo_id"""

STAR_TO_CONTRIBUTION_FUNNEL = f"""
    WITH human AS ({HUMAN_EVENTS}), starred AS (
        SELECT repo_id, actor_id, min(created_at) AS starred_at FROM human WHERE event_type = 'WatchEvent' GROUP BY ALL
    ), forked AS (
        SELECT s.*, (
            SELECT min(created_at) FROM human h
            WHERE h.repo_id = s.repo_id AND h.actor_id = s.actor_id AND event_type = 'ForkEvent'
              AND created_at >= starred_at
        ) AS forked_at
        FROM starred s
    )
    SELECT repo_id, count(*) AS stargazers, count(forked_at) AS forkers, count(*) FILTER (EXISTS (
        SELECT 1 FROM human h
        WHERE h.repo_id = f.repo_id AND h.actor_id = f.actor_id AND event_type = 'PullRequestEvent'
          AND action = 'opened' AND created_at >= forked_at
    )) AS contributors
    FROM forked f
    GROUP BY repo_id"""

ACTIVITY_PATTERNS = f"""
    SELECT dayname(event_date) AS day_name, event_hour, event_type, count(*) AS events
    FROM silver_events
    WHERE event_date BETWEEN DATE '{defaults.CALENDAR_START}' AND DATE '{defaults.CALENDAR_END}'
    GROUP BY ALL
    ORDER BY events DESC, day_name, event_hour, event_type NULLS FIRST
    LIMIT 20"""

EVENT_MIX_BY_TIME = """
    SELECT (dayofweek(event_date) + 1)::INTEGER AS day_of_week, event_hour, event_type, count(*) AS events,
           count(*) FILTER (is_bot) AS bot_events,
           count(*) / sum(count(*)) OVER (PARTITION BY day_of_week, event_hour) AS share_of_slot
    FROM silver_events
    GROUP BY day_of_week, event_hour, event_type"""

ACTION_MIX = """
    SELECT event_type, action, count(*) AS c
    FROM silver_events
    WHERE event_type IN ('IssuesEvent', 'PullRequestEvent')
    GROUP BY ALL
    ORDER BY event_type, c DESC, action NULLS FIRST"""

BUSIEST_REPO_DAYS = f"""
    SELECT repo_id, events_total, stars, forks, pushes, prs_opened, unique_human_actors
    FROM ({model.DAILY_METRICS})
    ORDER BY events_total DESC, repo_id, event_date
    LIMIT 10"""

TOP_STARRED_REPO_DAYS = f"""
    SELECT repo_id, stars, forks, prs_opened, events_total
    FROM ({model.DAILY_METRICS})
    WHERE stars > 0
    ORDER BY stars DESC, repo_id, event_date
    LIMIT 10"""

OWNER_ACTIVITY_ROLLUP = f"""
    SELECT CASE grouping(owner, month_start) WHEN 0 THEN 'owner_month' WHEN 1 THEN 'owner' ELSE 'total' END AS level,
           owner, month_start, count(*) AS events, {_STARS} AS stars, count(DISTINCT repo_id) AS active_repos,
           count(DISTINCT actor_id) FILTER (NOT is_bot) AS human_actors
    FROM (SELECT *, {_MONTH} AS month_start FROM silver_events) LEFT JOIN ({CURRENT_VERSIONS}) USING (repo_id)
    GROUP BY ROLLUP (owner, month_start)"""

PUSH_COMMITS = """
    WITH pushes AS (
        SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.commits[*]') END AS commits
        FROM silver_events
        WHERE event_type = 'PushEvent'
    )
    SELECT event_id, commit_no::INTEGER AS commit_no, repo_id, event_date, element ->> '$.sha' AS sha,
           element ->> '$.author.name' AS author_name, element ->> '$.message' AS message,
           CASE element ->> '$.distinct' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_distinct
    FROM (SELECT *, unnest(commits) AS element, generate_subscripts(commits, 1) AS commit_no FROM pushes)"""

PR_MERGE_TIMES = f"""
    WITH actions AS (
        SELECT repo_id, {json_integer("payload", "number")} AS number, action, created_at,
               min(created_at) FILTER (action = 'opened') OVER (PARTITION BY repo_id, number) AS opened_at
        FROM silver_events
        WHERE event_type = 'PullRequestEvent'
    ), waits AS (
        SELECT repo_id, min(epoch_us(created_at) - epoch_us(opened_at))
                        FILTER (action = 'merged' AND created_at >= opened_at) // 1000000 AS seconds
        FROM actions
        WHERE number IS NOT NULL AND opened_at IS NOT NULL
        GROUP BY repo_id, number
    )
    SELECT repo_id, count(*) AS opened, count(seconds) AS merged, median(seconds)::DOUBLE AS median_seconds,
           max(seconds) AS max_seconds
    FROM waits
    GROUP BY repo_id"""

ISSUE_BACKLOG = f"""
    WITH actions AS (
        SELECT *, {json_integer("payload", "issue.number")} AS number,
               lead(event_date) OVER (PARTITION BY repo_id, number ORDER BY event_date, created_at, event_id) AS until
        FROM silver_events
        WHERE event_type = 'IssuesEvent' AND action IN ('opened', 'reopened', 'closed') AND number IS NOT NULL
    )
    SELECT d.*, (
        SELECT count(*) FROM actions a
        WHERE a.repo_id = d.repo_id AND a.action <> 'closed' AND a.event_date <= d.event_date
          AND (a.until IS NULL OR a.until > d.event_date)
    ) AS open_issues
    FROM (
        SELECT repo_id, event_date, count(*) FILTER (action <> 'closed') AS openings,
               count(*) FILTER (action = 'closed') AS closings
        FROM actions
        GROUP BY ALL
    ) d"""

ISSUE_RESPONSE_TIMES = f"""
    WITH numbered AS (
        SELECT *, {json_integer("payload", "issue.number")} AS number FROM silver_events WHERE number IS NOT NULL
    ), issues AS (
        SELECT * FROM numbered
        WHERE event_type = 'IssuesEvent' AND action = 'opened'
        QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at, event_id) = 1
    ), waits AS (
        SELECT i.repo_id, min(epoch_us(c.created_at) - epoch_us(i.created_at)) // 1000000 AS seconds
        FROM issues i
        LEFT JOIN numbered c ON c.repo_id = i.repo_id AND c.number = i.number AND c.created_at >= i.created_at
            AND c.event_type = 'IssueCommentEvent' AND c.action = 'created' AND NOT c.is_bot
            AND c.actor_id IS NOT NULL AND c.actor_id IS DISTINCT FROM i.actor_id
        GROUP BY i.repo_id, i.number
    )
    SELECT repo_id, count(*) AS opened, count(seconds) AS answered, median(seconds)::DOUBLE AS median_seconds,
           max(seconds) AS max_seconds
    FROM waits
    GROUP BY repo_id"""

RELEASE_CADENCE = f"""
    WITH releases AS (
        SELECT *, nullif(event_date - lag(event_date) OVER (PARTITION BY repo_id ORDER BY event_date), 0) AS pause
        FROM silver_events
        WHERE event_type = 'ReleaseEvent'
    )
    SELECT repo_id, count(*) AS releases,
           last({json_text("payload", "release.tag_name")} ORDER BY event_date, created_at, event_id) AS latest_tag,
           max(event_date) AS last_release_date, avg(pause) AS mean_pause_days,
           max(pause)::INTEGER AS longest_pause_days, ({_LAST_DATE} - max(event_date))::INTEGER AS days_since_release
    FROM releases
    GROUP BY repo_id"""

EVENTS_WITH_NAME_AS_OF = """
    SELECT e.event_id, e.repo_id, v.repo_sk, v.repo_name AS name_as_of, v.owner AS owner_as_of,
           v.repo_name = e.repo_name AS name_matches
    FROM silver_events e
    LEFT JOIN repo_versions v ON v.repo_id = e.repo_id AND v.effective_from <= e.created_at
                             AND e.created_at < coalesce(v.effective_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY v.repo_sk DESC) = 1"""

REPO_NAME_HISTORY = """
    WITH changes AS (
        SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER in_order AS renamed
        FROM silver_events
        WHERE repo_name IS NOT NULL
        WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at, event_id)
    ), numbered AS (
        SELECT *, count(*) FILTER (renamed) OVER (PARTITION BY repo_id ORDER BY created_at, event_id) AS version
        FROM changes
    )
    SELECT repo_id, version::INTEGER AS version_no, repo_name, count(*) AS events, min(created_at) AS effective_from,
           lead(min(created_at)) OVER (PARTITION BY repo_id ORDER BY version) AS effective_to,
           effective_to IS NULL AS is_current
    FROM numbered
    GROUP BY repo_id, version, repo_name"""

STAR_CREDIBILITY = """
    WITH stars AS (
        SELECT repo_id, CASE
            WHEN actor_id IS NULL THEN 'anonymous'
            WHEN row_number() OVER (PARTITION BY repo_id, actor_id ORDER BY created_at, event_id) > 1 THEN 'repeated'
            WHEN is_bot THEN 'bot'
            WHEN EXISTS (
                SELECT 1 FROM silver_events other
                WHERE other.actor_id = star.actor_id
                  AND (other.event_type IS DISTINCT FROM 'WatchEvent' OR other.event_date <> star.event_date)
            ) THEN 'credible'
            ELSE 'throwaway'
        END AS kind
        FROM silver_events star
        WHERE event_type = 'WatchEvent'
    )
    SELECT repo_id, count(*) AS stars, count(*) FILTER (kind = 'anonymous') AS anonymous_stars,
           count(*) FILTER (kind = 'repeated') AS repeated_stars, count(*) FILTER (kind = 'bot') AS bot_stars,
           count(*) FILTER (kind = 'throwaway') AS throwaway_stars,
           count(*) FILTER (kind = 'credible') AS credible_stars, credible_stars / count(*) AS credible_share
    FROM stars
    GROUP BY repo_id"""

PR_REVIEW_COVERAGE = f"""
    WITH actions AS (
        SELECT *, {json_integer("payload", "number")} AS number
        FROM silver_events
        WHERE event_type = 'PullRequestEvent' AND actor_id IS NOT NULL
    ), openings AS (
        SELECT DISTINCT ON (repo_id, number) * FROM actions WHERE action = 'opened' ORDER BY created_at, event_id
    ), merges AS (
        SELECT DISTINCT ON (repo_id, number)
               repo_id, number, o.actor_id AS author, m.actor_id AS merger, o.created_at AS since, m.created_at AS until
        FROM openings o JOIN actions m USING (repo_id, number)
        WHERE m.action = 'merged' AND m.created_at >= o.created_at
        ORDER BY m.created_at, m.event_id
    ), reviews AS (
        SELECT *, {json_integer("payload", "pull_request.number")} AS number,
               {json_text("payload", "review.state")} AS state
        FROM ({HUMAN_EVENTS})
        WHERE event_type = 'PullRequestReviewEvent'
    )
    SELECT m.repo_id, count(DISTINCT m.number) AS merged, count(DISTINCT r.number) AS reviewed,
           count(DISTINCT r.number) FILTER (state = 'approved') AS approved,
           count(*) FILTER (r.number IS NULL AND author = merger) AS self_merged_unreviewed,
           count(DISTINCT r.actor_id) AS reviewers
    FROM merges m
    LEFT JOIN reviews r
      ON r.repo_id = m.repo_id AND r.number = m.number AND r.actor_id <> author AND r.created_at BETWEEN since AND until
    GROUP BY m.repo_id"""

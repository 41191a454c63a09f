"""Brute-force reference implementations of the graph queries for tests, in DuckDB SQL over the exported tables."""

from forgelake.model.sql import HUMAN_EVENTS, json_integer

FORK_NETWORK_ROOTS = f"""
    WITH RECURSIVE links AS (
        SELECT {json_integer("payload", "forkee.id")} AS fork, first(repo_id ORDER BY created_at, event_id) AS parent
        FROM silver_events
        WHERE event_type = 'ForkEvent' AND fork <> repo_id
        GROUP BY fork
    ), descendants AS (
        SELECT DISTINCT parent AS repo_id, parent AS root_repo_id, 0 AS depth
        FROM links
        WHERE parent NOT IN (SELECT fork FROM links)
        UNION ALL
        SELECT fork, root_repo_id, depth + 1 FROM descendants JOIN links ON parent = repo_id
    )
    SELECT *
    FROM (SELECT fork AS repo_id FROM links UNION SELECT parent FROM links)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_repo_id) AS network_size FROM descendants) USING (repo_id)"""

# Only repositories with no lower-id neighbour can supply a community id, so only their ids are propagated.
CONTRIBUTOR_COMMUNITIES = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT repo_id, actor_id FROM ({HUMAN_EVENTS}) WHERE event_type IN ('PushEvent', 'PullRequestEvent')
    ), neighbours AS (
        SELECT DISTINCT a.repo_id, b.repo_id AS other FROM links a JOIN links b USING (actor_id)
    ), reached AS (
        SELECT repo_id, repo_id AS origin FROM neighbours GROUP BY repo_id HAVING min(other) = repo_id
        UNION
        SELECT other, origin FROM reached JOIN neighbours USING (repo_id)
    ), labelled AS (
        SELECT repo_id, min(origin) AS community_id FROM reached GROUP BY repo_id
    )
    SELECT * FROM labelled JOIN (
        SELECT community_id, count(DISTINCT repo_id) AS community_repos, count(DISTINCT actor_id) AS community_actors
        FROM labelled JOIN links USING (repo_id)
        GROUP BY community_id
    ) USING (community_id)"""

REPO_INFLUENCE_RANK = f"""
    WITH RECURSIVE links AS (
        SELECT *, count(*) OVER (PARTITION BY repo_id) AS actors, count(*) OVER (PARTITION BY actor_id) AS repos,
               1 / count(DISTINCT repo_id) OVER () AS even_share
        FROM (SELECT DISTINCT repo_id, actor_id FROM ({HUMAN_EVENTS}))
    ), scores AS (
        SELECT DISTINCT 0 AS step, repo_id, actors, even_share AS score FROM links
        UNION ALL
        SELECT step + 1, repo_id, actors, 0.15 * even_share + 0.85 * sum(received / repos)
        FROM links JOIN (
            SELECT step, actor_id, sum(score / scores.actors) AS received
            FROM scores JOIN links USING (repo_id)
            WHERE step < 20
            GROUP BY step, actor_id
        ) USING (actor_id)
        GROUP BY step, repo_id, actors, even_share
    )
    SELECT repo_id, actors, score FROM scores WHERE step = 20"""

RELATED_REPOS = f"""
    WITH stars AS (
        SELECT *, count(*) OVER (PARTITION BY repo_id) AS stargazers
        FROM (SELECT DISTINCT repo_id, actor_id FROM ({HUMAN_EVENTS}) WHERE event_type = 'WatchEvent')
    ), pairs AS (
        SELECT a.repo_id, b.repo_id AS related_repo_id, count(*) AS shared,
               count(*) / (a.stargazers + b.stargazers - count(*)) AS similarity
        FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id
        GROUP BY a.repo_id, b.repo_id, a.stargazers, b.stargazers
        HAVING count(*) >= 2
    )
    SELECT repo_id, related_repo_id,
           (row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, related_repo_id))::INTEGER AS place,
           shared, similarity
    FROM pairs
    QUALIFY place <= 5"""

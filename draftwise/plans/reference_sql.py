"""DuckDB SQL stating what the batch jobs return, used by the tests as an oracle.

Each constant is a complete query over the input tables registered as views
under their own names. Shared steps are written once as CTE text and composed.
Rounding as Python rounds is ``printf('%.Nf', x)::DOUBLE``: printf formats the
exact binary value with ties to even.
"""

# Every participant entry of every delivery, with its 0-based slot.
ENTRIES = """
entries AS (
  SELECT match_id, match_ts, ingested_at, info.gameVersion AS game_version,
         CAST(slot AS INTEGER) AS slot, p
  FROM (
    SELECT match_id, match_ts, ingested_at, info,
           unnest(info.participants) AS p,
           unnest(range(len(info.participants))) AS slot
    FROM match_records
  )
)"""

META_GROUPS = """
SELECT p.championName AS champion,
       p.individualPosition AS role,
       avg(CASE WHEN p.win THEN 1 ELSE 0 END)::DOUBLE AS win_rate,
       count(p.championName)::BIGINT AS games
FROM entries
GROUP BY p.championName, p.individualPosition"""

CHAMPION_ROLE_STATS = f"WITH {ENTRIES} {META_GROUPS}"

BUILD_META = f"WITH {ENTRIES} {META_GROUPS} HAVING count(p.championName) > 100"

# Newest usable delivery per match, then each listed player's history rows.
HISTORY = """
pairs AS (
  SELECT puuid, match_id, max(match_ts) AS match_ts
  FROM match_index GROUP BY puuid, match_id
), recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY match_ts DESC, match_id DESC) AS recency
    FROM pairs
  ) WHERE recency <= 50
), newest AS (
  SELECT match_id, participants FROM (
    SELECT match_id, info.participants AS participants,
           row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_records
    WHERE len(info.participants) > 0
  ) WHERE rn = 1
), located AS (
  SELECT r.puuid, r.match_id, r.match_ts, n.participants,
         list_position(list_transform(n.participants, lambda x: x.puuid), r.puuid) AS pos
  FROM recent r LEFT JOIN newest n ON n.match_id = r.match_id
), classified AS (
  SELECT puuid, match_id, match_ts,
         CASE WHEN pos IS NOT NULL AND pos > 0 THEN participants[pos] END AS e,
         CASE WHEN participants IS NULL THEN 'no_match'
              WHEN pos IS NULL OR pos = 0 THEN 'player_missing'
              ELSE 'found' END AS outcome
  FROM located
), history AS (
  SELECT puuid, match_id, match_ts,
         e.riotIdGameName AS player_name,
         e.championName AS champion,
         NULLIF(e.teamPosition, '') AS role,
         CAST(CASE WHEN e.win THEN 1 ELSE 0 END AS INTEGER) AS win,
         e.kills, e.deaths, e.assists,
         printf('%.2f', (e.kills + e.assists) / greatest(e.deaths, 1))::DOUBLE AS kda,
         e.totalDamageDealtToChampions AS damage_dealt,
         e.totalDamageTaken AS damage_taken,
         e.goldEarned AS gold,
         e.visionScore AS vision
  FROM classified
  WHERE outcome = 'found'
    AND e.riotIdGameName IS NOT NULL AND e.championName IS NOT NULL
    AND e.teamPosition IS NOT NULL AND e.win IS NOT NULL
    AND e.kills IS NOT NULL AND e.deaths IS NOT NULL AND e.assists IS NOT NULL
    AND e.totalDamageDealtToChampions IS NOT NULL AND e.totalDamageTaken IS NOT NULL
    AND e.goldEarned IS NOT NULL AND e.visionScore IS NOT NULL
)"""

BUILD_HISTORY = f"WITH {HISTORY} SELECT * FROM history"

HISTORY_REJECTS = f"""WITH {HISTORY}
SELECT puuid, match_id, 'no_match' AS reason FROM classified WHERE outcome = 'no_match'
UNION ALL
SELECT puuid, match_id, 'null_field' AS reason FROM classified
WHERE outcome = 'found' AND (
  e.riotIdGameName IS NULL OR e.championName IS NULL OR e.teamPosition IS NULL
  OR e.win IS NULL OR e.kills IS NULL OR e.deaths IS NULL OR e.assists IS NULL
  OR e.totalDamageDealtToChampions IS NULL OR e.totalDamageTaken IS NULL
  OR e.goldEarned IS NULL OR e.visionScore IS NULL)"""

RECENT_MATCH_INDEX = f"WITH {HISTORY} SELECT puuid, match_id, match_ts, CAST(recency AS INTEGER) AS recency FROM recent"

PLAYED_CHAMPIONS = f"""WITH {HISTORY}
SELECT puuid, champion, count(*)::BIGINT AS games FROM history GROUP BY puuid, champion"""

ROLE_COUNTS = f"""WITH {HISTORY}
SELECT puuid, role, count(*)::BIGINT AS games FROM history GROUP BY puuid, role"""

FAVORITES = """
role_games AS (
  SELECT puuid, role, count(*)::BIGINT AS games FROM history GROUP BY puuid, role
), favorites AS (
  SELECT * FROM (
    SELECT puuid, role, games,
           CAST(row_number() OVER (PARTITION BY puuid ORDER BY games DESC, role ASC NULLS LAST) AS INTEGER) AS position
    FROM role_games
  ) WHERE position <= 2
)"""

FAVORITE_ROLES = f"WITH {HISTORY}, {FAVORITES} SELECT puuid, position, role, games FROM favorites"

ENRICH_HISTORY = f"""WITH {HISTORY}
SELECT h.puuid, h.match_id, h.champion, c.attack, c.defense, c.magic, c.difficulty, c.tags
FROM history h LEFT JOIN champion_attrs c ON c.champion = h.champion"""

PROFILES = """
profiles AS (
  SELECT h.puuid,
         avg(c.attack)::DOUBLE AS attack, avg(c.defense)::DOUBLE AS defense,
         avg(c.magic)::DOUBLE AS magic, avg(c.difficulty)::DOUBLE AS difficulty
  FROM history h JOIN champion_attrs c ON c.champion = h.champion
  GROUP BY h.puuid
), stats AS (
  SELECT h.puuid, avg(h.kills)::DOUBLE AS avg_kills, avg(h.assists)::DOUBLE AS avg_assists,
         avg(h.vision)::DOUBLE AS avg_vision, count(DISTINCT h.match_id)::BIGINT AS games,
         count(DISTINCT h.match_id) FILTER (WHERE c.champion IS NOT NULL)::BIGINT AS matched_games
  FROM history h LEFT JOIN champion_attrs c ON c.champion = h.champion
  GROUP BY h.puuid
)"""

PLAYER_PROFILES = f"""WITH {HISTORY}, {PROFILES}
SELECT s.puuid, p.attack, p.defense, p.magic, p.difficulty,
       s.avg_kills, s.avg_assists, s.avg_vision, s.games, s.matched_games
FROM stats s LEFT JOIN profiles p ON p.puuid = s.puuid"""

FORMAT_PROFILE = f"""WITH {HISTORY}, {PROFILES}
SELECT s.puuid,
       printf('%.2f', p.attack)::DOUBLE AS attack, printf('%.2f', p.defense)::DOUBLE AS defense,
       printf('%.2f', p.magic)::DOUBLE AS magic, printf('%.2f', p.difficulty)::DOUBLE AS difficulty,
       printf('%.1f', s.avg_kills)::DOUBLE AS avg_kills,
       printf('%.1f', s.avg_assists)::DOUBLE AS avg_assists,
       printf('%.1f', s.avg_vision)::DOUBLE AS avg_vision
FROM stats s LEFT JOIN profiles p ON p.puuid = s.puuid"""

META = """
meta AS (
  SELECT p.championName AS champion, p.individualPosition AS role,
         avg(CASE WHEN p.win THEN 1 ELSE 0 END)::DOUBLE AS win_rate,
         count(p.championName)::BIGINT AS games
  FROM entries
  GROUP BY p.championName, p.individualPosition
  HAVING count(p.championName) > 100
)"""

CANDIDATES = """
candidates AS (
  SELECT f.puuid, m.champion, m.role, m.win_rate, m.games
  FROM favorites f JOIN meta m ON m.role = f.role
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.puuid = f.puuid AND h.champion = m.champion)
)"""

ROLE_CANDIDATES = f"WITH {ENTRIES}, {HISTORY}, {FAVORITES}, {META}, {CANDIDATES} SELECT * FROM candidates"


def _scored(key_expr_hist: str, key_expr_attr: str) -> str:
    return f"""
keyed_profiles AS (
  SELECT h.puuid,
         avg(c.attack)::DOUBLE AS attack, avg(c.defense)::DOUBLE AS defense,
         avg(c.magic)::DOUBLE AS magic, avg(c.difficulty)::DOUBLE AS difficulty
  FROM history h JOIN champion_attrs c ON {key_expr_attr.format(t='c')} = {key_expr_hist.format(t='h')}
  GROUP BY h.puuid
), scored AS (
  SELECT c.puuid, c.champion, c.role, c.win_rate, c.games, a.tags, a.difficulty AS champ_difficulty,
         sqrt((a.attack - p.attack) * (a.attack - p.attack) + (a.defense - p.defense) * (a.defense - p.defense)
              + (a.magic - p.magic) * (a.magic - p.magic)
              + (a.difficulty - p.difficulty) * (a.difficulty - p.difficulty)) AS dist,
         (10.0::DOUBLE - abs(a.difficulty - p.difficulty)) / 10.0::DOUBLE AS difficulty_fit
  FROM candidates c
  JOIN champion_attrs a ON {key_expr_attr.format(t='a')} = {key_expr_hist.format(t='c')}
  JOIN keyed_profiles p ON p.puuid = c.puuid
), final AS (
  SELECT *, 1.0::DOUBLE / (1.0::DOUBLE + dist) AS similarity, ln(1 + games) AS popularity,
         0.4::DOUBLE * (1.0::DOUBLE / (1.0::DOUBLE + dist)) + 0.4::DOUBLE * win_rate
         + 0.1::DOUBLE * ln(1 + games) + 0.1::DOUBLE * difficulty_fit AS score
  FROM scored
)"""


_EXACT = "{t}.champion"
_FOLDED = "regexp_replace(lower({t}.champion), '[^a-z0-9]', '', 'g')"

CANDIDATE_SCORES = f"""WITH {ENTRIES}, {HISTORY}, {FAVORITES}, {META}, {CANDIDATES}, {_scored(_EXACT, _EXACT)}
SELECT puuid, champion, role, win_rate, games, dist, similarity, popularity, difficulty_fit, score FROM final"""


def _top3(key_hist: str, key_attr: str) -> str:
    return f"""WITH {ENTRIES}, {HISTORY}, {FAVORITES}, {META}, {CANDIDATES}, {_scored(key_hist, key_attr)}
SELECT puuid, CAST(rank AS INTEGER) AS rank, champion, role, win_rate, games, score FROM (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY score DESC, champion ASC, role ASC) AS rank
  FROM final
) WHERE rank <= 3"""


RECOMMEND = _top3(_EXACT, _EXACT)
RECOMMEND_NORMALIZED = _top3(_FOLDED, _FOLDED)

RECOMMEND_DISTINCT = f"""WITH {ENTRIES}, {HISTORY}, {FAVORITES}, {META}, {CANDIDATES}, {_scored(_EXACT, _EXACT)},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY puuid, champion ORDER BY score DESC, role ASC) AS b FROM final
  ) WHERE b = 1
)
SELECT puuid, CAST(rank AS INTEGER) AS rank, champion, role, win_rate, games, score FROM (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY score DESC, champion ASC) AS rank FROM best
) WHERE rank <= 3"""


PARTICIPANTS_FLAT = f"""WITH {ENTRIES}
SELECT match_id, match_ts, ingested_at, game_version, slot,
       p.puuid AS puuid, p.riotIdGameName AS player_name, p.riotIdTagline AS tag_line,
       p.championName AS champion, p.individualPosition AS individual_position,
       p.teamPosition AS team_position, p.teamId AS team_id, p.win AS win,
       p.kills AS kills, p.deaths AS deaths, p.assists AS assists,
       p.totalDamageDealtToChampions AS damage_dealt, p.totalDamageTaken AS damage_taken,
       p.goldEarned AS gold, p.visionScore AS vision
FROM entries"""

# A delivery's first entry of a player: the slot where the player's id first occurs.
FIRST_ENTRIES = """
first_entries AS (
  SELECT match_id, match_ts, ingested_at, slot, p, ids FROM (
    SELECT match_id, match_ts, ingested_at, slot, p,
           list_transform(info.participants, lambda x: x.puuid) AS ids,
           list_position(list_transform(info.participants, lambda x: x.puuid), p.puuid) AS first_pos
    FROM (
      SELECT match_id, match_ts, ingested_at, info,
             unnest(info.participants) AS p,
             CAST(unnest(range(len(info.participants))) AS INTEGER) AS slot
      FROM match_records
    )
  ) WHERE p.puuid IS NOT NULL AND first_pos = slot + 1
)"""

FIRST_PARTICIPANT = f"""WITH {FIRST_ENTRIES}
SELECT match_id, ingested_at, p.puuid AS puuid, slot, p.championName AS champion,
       p.teamPosition AS team_position, p.win AS win
FROM first_entries"""

MATCH_REJECTS = """
SELECT match_id, ingested_at,
       CASE WHEN info IS NULL THEN 'no_info' ELSE 'no_participants' END AS reason
FROM match_records
WHERE info IS NULL OR info.participants IS NULL OR len(info.participants) = 0"""

KDA_VALUES = f"""WITH {ENTRIES}
SELECT match_id, ingested_at, slot, p.puuid AS puuid,
       CASE WHEN p.deaths IS NOT NULL
            THEN printf('%.2f', (p.kills + p.assists) / greatest(p.deaths, 1))::DOUBLE END AS kda
FROM entries"""

DUPLICATE_PARTICIPANTS = f"""WITH {FIRST_ENTRIES}
SELECT match_id, ingested_at, puuid, occurrences, first_slot FROM (
  SELECT match_id, ingested_at, p.puuid AS puuid,
         CAST(len(list_filter(ids, lambda y: y = p.puuid)) AS INTEGER) AS occurrences,
         slot AS first_slot
  FROM first_entries
) WHERE occurrences >= 2"""

MATCH_OUTCOME_CHECK = """
SELECT match_id, ingested_at,
       CAST(len(info.participants) AS INTEGER) AS entries,
       CAST(len(list_distinct(list_filter(list_transform(list_filter(info.participants, lambda p: p.win), lambda p: p.teamId), lambda t: t IS NOT NULL))) AS INTEGER) AS winning_teams,
       CAST(len(list_filter(info.participants, lambda p: p.win IS NULL)) AS INTEGER) AS null_wins,
       len(list_distinct(list_filter(list_transform(list_filter(info.participants, lambda p: p.win), lambda p: p.teamId), lambda t: t IS NOT NULL))) = 1
         AND len(list_filter(info.participants, lambda p: p.win IS NULL)) = 0 AS ok
FROM match_records
WHERE len(info.participants) > 0"""

DUPLICATE_DELIVERIES = """
SELECT match_id, count(*)::BIGINT AS deliveries,
       count(DISTINCT ingested_at)::BIGINT AS distinct_ingests,
       count(DISTINCT to_json(struct_pack(t := match_ts, i := info))) > 1 AS content_differs,
       min(ingested_at) AS first_ingest, max(ingested_at) AS last_ingest
FROM match_records
GROUP BY match_id
HAVING count(*) >= 2"""

_FIELDS = [
    ("puuid", True), ("riotIdGameName", True), ("riotIdTagline", True), ("championId", False),
    ("championName", True), ("individualPosition", True), ("teamPosition", True), ("teamId", False),
    ("win", False), ("kills", False), ("deaths", False), ("assists", False),
    ("totalDamageDealtToChampions", False), ("totalDamageTaken", False), ("goldEarned", False),
    ("visionScore", False),
]

MATCH_FIELD_NULLS = f"WITH {ENTRIES} " + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS field, count(*)::BIGINT AS entries, "
    f"count(*) FILTER (WHERE p.{name} IS NULL)::BIGINT AS nulls, "
    + (f"count(*) FILTER (WHERE p.{name} = '')::BIGINT AS empties " if text else "0::BIGINT AS empties ")
    + "FROM entries"
    for name, text in _FIELDS
)

ROLE_MISMATCH_RATES = f"""WITH {ENTRIES}
SELECT p.championName AS champion, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE p.individualPosition IS DISTINCT FROM p.teamPosition)::BIGINT AS mismatches,
       (count(*) FILTER (WHERE p.individualPosition IS DISTINCT FROM p.teamPosition) / count(*))::DOUBLE AS rate
FROM entries WHERE p.championName IS NOT NULL
GROUP BY p.championName"""

META_BY_PATCH = f"""WITH {ENTRIES}
SELECT CASE WHEN len(string_split(game_version, '.')) >= 2
            THEN string_split(game_version, '.')[1] || '.' || string_split(game_version, '.')[2] END AS patch,
       p.championName AS champion, p.individualPosition AS role,
       avg(CASE WHEN p.win THEN 1 ELSE 0 END)::DOUBLE AS win_rate,
       count(p.championName)::BIGINT AS games
FROM entries
GROUP BY 1, 2, 3
HAVING count(p.championName) > 100"""

NEWEST_DELIVERIES = """
newest_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_records WHERE len(info.participants) > 0
  ) WHERE rn = 1
), newest_entries AS (
  SELECT match_id, match_ts, CAST(slot AS INTEGER) AS slot, p,
         list_position(list_transform(info.participants, lambda x: x.puuid), p.puuid) AS first_pos
  FROM (
    SELECT match_id, match_ts, info, unnest(info.participants) AS p,
           unnest(range(len(info.participants))) AS slot
    FROM newest_rows
  )
)"""

META_DISTINCT_MATCHES = f"""WITH {NEWEST_DELIVERIES}
SELECT p.championName AS champion, p.individualPosition AS role,
       avg(CASE WHEN p.win THEN 1 ELSE 0 END)::DOUBLE AS win_rate,
       count(p.championName)::BIGINT AS games
FROM newest_entries
GROUP BY 1, 2
HAVING count(p.championName) > 100"""

CHAMPION_ROLE_KDA = f"""WITH {ENTRIES}
SELECT p.championName AS champion, p.individualPosition AS role, count(*)::BIGINT AS entries,
       avg(p.kills)::DOUBLE AS avg_kills, avg(p.deaths)::DOUBLE AS avg_deaths,
       avg(p.assists)::DOUBLE AS avg_assists
FROM entries GROUP BY 1, 2"""

PICK_SHARE_BY_ROLE = f"""WITH {ENTRIES}, counts AS (
  SELECT p.individualPosition AS role, p.championName AS champion, count(*)::BIGINT AS games
  FROM entries WHERE p.championName IS NOT NULL GROUP BY 1, 2
)
SELECT role, champion, games,
       (games / sum(games) OVER (PARTITION BY role))::DOUBLE AS share,
       CAST(row_number() OVER (PARTITION BY role ORDER BY games DESC, champion ASC) AS INTEGER) AS rank
FROM counts"""

PLAYER_CHAMPION_STATS = f"""WITH {NEWEST_DELIVERIES}
SELECT p.puuid AS puuid, p.championName AS champion, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE p.win)::BIGINT AS wins,
       avg(CASE WHEN p.deaths IS NOT NULL THEN (p.kills + p.assists) / greatest(p.deaths, 1) END)
         FILTER (WHERE p.kills IS NOT NULL AND p.deaths IS NOT NULL AND p.assists IS NOT NULL)::DOUBLE AS avg_kda
FROM newest_entries
WHERE p.puuid IS NOT NULL AND p.championName IS NOT NULL AND first_pos = slot + 1
GROUP BY 1, 2"""

ATTACH_MATCHES = """
WITH pairs AS (SELECT DISTINCT puuid, match_id FROM match_index),
newest AS (
  SELECT match_id, participants FROM (
    SELECT match_id, info.participants AS participants,
           row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_records WHERE len(info.participants) > 0
  ) WHERE rn = 1
), located AS (
  SELECT r.puuid, r.match_id, n.participants,
         list_position(list_transform(n.participants, lambda x: x.puuid), r.puuid) AS pos
  FROM pairs r LEFT JOIN newest n ON n.match_id = r.match_id
)
SELECT puuid, match_id,
       CASE WHEN participants IS NULL THEN 'match_missing'
            WHEN pos IS NULL OR pos = 0 THEN 'player_missing' ELSE 'ok' END AS found,
       CASE WHEN pos > 0 THEN CAST(pos - 1 AS INTEGER) END AS slot,
       CASE WHEN pos > 0 THEN participants[pos].championName END AS champion,
       CASE WHEN pos > 0 THEN participants[pos].teamPosition END AS team_position,
       CASE WHEN pos > 0 THEN participants[pos].win END AS win
FROM located"""

PLAYER_ACTIVITY = f"""WITH {ENTRIES}
SELECT p.puuid AS puuid, count(DISTINCT match_id)::BIGINT AS matches,
       count(DISTINCT p.championName)::BIGINT AS champions,
       min(match_ts) AS first_match, max(match_ts) AS last_match
FROM entries WHERE p.puuid IS NOT NULL GROUP BY 1"""

_DAY = "CAST(match_ts AT TIME ZONE 'UTC' AS DATE)"

DAILY_MATCH_VOLUME = f"""WITH {ENTRIES},
days AS (SELECT DISTINCT match_id, {_DAY} AS day FROM match_records),
players AS (SELECT DISTINCT match_id, p.puuid AS puuid FROM entries WHERE p.puuid IS NOT NULL)
SELECT day, count(DISTINCT match_id)::BIGINT AS matches, count(DISTINCT puuid)::BIGINT AS players
FROM days LEFT JOIN players USING (match_id) GROUP BY day"""

INGESTION_LAG = f"""
SELECT {_DAY} AS day, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(match_ts) <= 3600000000)::BIGINT AS within_1h,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(match_ts) <= 86400000000)::BIGINT AS within_1d,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(match_ts) > 86400000000)::BIGINT AS later,
       CAST(trunc(max(epoch_us(ingested_at) - epoch_us(match_ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM match_records GROUP BY 1"""

CURRENT_CATALOG = """
SELECT version, entry_pos, entry_key, id, name, tags, info.attack AS attack, info.defense AS defense,
       info.magic AS magic, info.difficulty AS difficulty
FROM champion_feed WHERE version_pos = 0"""

LANES = """
first_lanes AS (
  SELECT champion AS listed, arg_min(lane, priority * 100000 + list_pos) AS lane
  FROM lane_lists GROUP BY champion
)"""

ASSIGN_LANE = f"""WITH {LANES}
SELECT f.name AS champion, coalesce(l.lane, 'Outros') AS lane
FROM champion_feed f LEFT JOIN first_lanes l ON l.listed = f.name
WHERE f.version_pos = 0"""

_CATALOG = f"""WITH {LANES}, catalog AS (
  SELECT f.name AS champion, coalesce(l.lane, 'Outros') AS lane, array_to_string(f.tags, ',') AS tags,
         f.info.difficulty AS difficulty, f.info.attack AS attack, f.info.defense AS defense,
         f.info.magic AS magic
  FROM champion_feed f LEFT JOIN first_lanes l ON l.listed = f.name
  WHERE f.version_pos = 0
)"""

BUILD_CATALOG = f"{_CATALOG} SELECT * FROM catalog"

CATALOG_COVERAGE = f"""{_CATALOG}
SELECT count(*)::BIGINT AS champions, count(*) FILTER (WHERE lane = 'Outros')::BIGINT AS default_lane FROM catalog"""

CATALOG_VERSION_DIFF = """
WITH n AS (SELECT * FROM champion_feed WHERE version_pos = 0),
o AS (SELECT * FROM champion_feed WHERE version_pos = 1),
j AS (
  SELECT coalesce(n.id, o.id) AS id,
         CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed'
              WHEN o.tags IS DISTINCT FROM n.tags OR o.info.attack IS DISTINCT FROM n.info.attack
                OR o.info.defense IS DISTINCT FROM n.info.defense OR o.info.magic IS DISTINCT FROM n.info.magic
                OR o.info.difficulty IS DISTINCT FROM n.info.difficulty THEN 'changed' END AS change,
         o.info.attack AS old_attack, n.info.attack AS new_attack,
         o.info.defense AS old_defense, n.info.defense AS new_defense,
         o.info.magic AS old_magic, n.info.magic AS new_magic,
         o.info.difficulty AS old_difficulty, n.info.difficulty AS new_difficulty
  FROM n FULL OUTER JOIN o ON n.id = o.id
)
SELECT * FROM j WHERE change IS NOT NULL"""

LANE_LIST_ISSUES = """
WITH cur AS (SELECT DISTINCT name AS champion FROM champion_feed WHERE version_pos = 0),
listed AS (
  SELECT champion, count(*) AS n FROM lane_lists GROUP BY champion
), lanes AS (
  SELECT champion, list(lane ORDER BY first_priority) AS lanes FROM (
    SELECT champion, lane, min(priority) AS first_priority FROM lane_lists GROUP BY champion, lane
  ) GROUP BY champion
)
SELECT 'repeated' AS issue, l.champion, a.lanes
FROM listed l JOIN lanes a ON a.champion = l.champion WHERE l.n >= 2
UNION ALL
SELECT 'unknown', l.champion, a.lanes
FROM listed l JOIN lanes a ON a.champion = l.champion
WHERE l.champion NOT IN (SELECT champion FROM cur)
UNION ALL
SELECT 'unlisted', champion, []::VARCHAR[] FROM cur WHERE champion NOT IN (SELECT champion FROM lane_lists)"""

CHAMPION_KEY_COLLISIONS = f"""WITH {ENTRIES},
names AS (
  SELECT champion, max(m) AS m, max(t) AS t FROM (
    SELECT DISTINCT p.championName AS champion, 1 AS m, 0 AS t FROM entries WHERE p.championName IS NOT NULL
    UNION ALL
    SELECT DISTINCT champion, 0, 1 FROM champion_attrs
  ) GROUP BY champion
)
SELECT regexp_replace(lower(champion), '[^a-z0-9]', '', 'g') AS key,
       list_sort(list(champion)) AS names,
       CAST(sum(m) AS INTEGER) AS in_matches, CAST(sum(t) AS INTEGER) AS in_table
FROM names GROUP BY 1
HAVING count(*) >= 2 OR regexp_replace(lower(champion), '[^a-z0-9]', '', 'g') = ''"""

PARSE_PLAYER_IDS = """
SELECT request_id,
       CASE WHEN len(string_split(player_id, '#')) = 2 THEN string_split(player_id, '#')[1] END AS name,
       CASE WHEN len(string_split(player_id, '#')) = 2 THEN string_split(player_id, '#')[2] END AS tag,
       coalesce(len(string_split(player_id, '#')) = 2, false) AS valid
FROM recommendation_requests"""

RESOLVED = """
parsed AS (
  SELECT request_id, player_id,
         CASE WHEN len(string_split(player_id, '#')) = 2 THEN string_split(player_id, '#')[1] END AS name,
         CASE WHEN len(string_split(player_id, '#')) = 2 THEN string_split(player_id, '#')[2] END AS tag,
         coalesce(len(string_split(player_id, '#')) = 2, false) AS valid
  FROM recommendation_requests
), best AS (
  SELECT game_name, tag_line, arg_min(puuid, struct_pack(o := -epoch_us(updated_at), p := puuid)) AS puuid
  FROM account_ids GROUP BY game_name, tag_line
), resolved AS (
  SELECT r.request_id, r.player_id, r.name, r.tag,
         CASE WHEN NOT r.valid THEN 'invalid_id' WHEN b.puuid IS NULL THEN 'unknown_account' ELSE 'ok' END AS status,
         b.puuid
  FROM parsed r LEFT JOIN best b ON b.game_name = r.name AND b.tag_line = r.tag
)"""

RESOLVE_ACCOUNTS = f"WITH {RESOLVED} SELECT request_id, name, tag, status, puuid FROM resolved"

REQUEST_STATUS_SUMMARY = f"""WITH {RESOLVED}, {HISTORY}, {PROFILES},
statuses AS (
  SELECT r.player_id,
         CASE WHEN r.status <> 'ok' THEN r.status
              WHEN r.puuid NOT IN (SELECT puuid FROM history) THEN 'no_history'
              WHEN r.puuid NOT IN (SELECT puuid FROM profiles) THEN 'no_profile'
              ELSE 'ok' END AS status
  FROM resolved r
)
SELECT status, count(*)::BIGINT AS requests, count(DISTINCT player_id)::BIGINT AS distinct_ids
FROM statuses GROUP BY status"""

PROFILE_CARDS = f"""WITH {HISTORY}, {FAVORITES}, {PROFILES},
rounded AS (
  SELECT puuid, printf('%.2f', attack)::DOUBLE AS attack, printf('%.2f', defense)::DOUBLE AS defense,
         printf('%.2f', magic)::DOUBLE AS magic, printf('%.2f', difficulty)::DOUBLE AS difficulty
  FROM profiles
), roles AS (
  SELECT puuid, array_to_string(list(coalesce(role, '') ORDER BY position), ', ') AS roles_text
  FROM favorites GROUP BY puuid
)
SELECT r.puuid,
       CASE WHEN attack IS NULL THEN '—' WHEN attack < 4 THEN 'Baixo' WHEN attack < 7 THEN 'Médio' ELSE 'Alto' END AS attack_band,
       CASE WHEN defense IS NULL THEN '—' WHEN defense < 4 THEN 'Baixo' WHEN defense < 7 THEN 'Médio' ELSE 'Alto' END AS defense_band,
       CASE WHEN magic IS NULL THEN '—' WHEN magic < 4 THEN 'Baixo' WHEN magic < 7 THEN 'Médio' ELSE 'Alto' END AS magic_band,
       CASE WHEN difficulty IS NULL THEN '—' WHEN difficulty < 4 THEN 'Baixo' WHEN difficulty < 7 THEN 'Médio' ELSE 'Alto' END AS difficulty_band,
       coalesce(least(100.0, greatest(0.0, attack * 10.0)), 0.0)::DOUBLE AS attack_pct,
       coalesce(least(100.0, greatest(0.0, defense * 10.0)), 0.0)::DOUBLE AS defense_pct,
       coalesce(least(100.0, greatest(0.0, magic * 10.0)), 0.0)::DOUBLE AS magic_pct,
       coalesce(least(100.0, greatest(0.0, difficulty * 10.0)), 0.0)::DOUBLE AS difficulty_pct,
       CASE WHEN attack >= defense AND attack >= magic THEN 'attack'
            WHEN defense >= magic THEN 'defense' ELSE 'magic' END AS dominant,
       coalesce(o.roles_text, '') AS roles_text
FROM rounded r LEFT JOIN roles o ON o.puuid = r.puuid"""


# The exports read back exactly what they wrote, so their statements are those
# of the tables they export (with CSV's empty text read back as NULL).
EXPORT_HISTORY_CSV = f"""WITH {HISTORY}
SELECT puuid, match_id, match_ts, NULLIF(player_name, '') AS player_name, NULLIF(champion, '') AS champion,
       role, win, kills, deaths, assists, kda, damage_dealt, damage_taken, gold, vision
FROM history"""

EXPORT_CATALOG_CSV = f"""{_CATALOG}
SELECT NULLIF(champion, '') AS champion, NULLIF(lane, '') AS lane, NULLIF(tags, '') AS tags,
       difficulty, attack, defense, magic
FROM catalog"""

def _assets(base: str, version: str = "26.10.1") -> str:
    return f"""
assets AS (
  SELECT id, name, '{base}/img/champion/splash/' || id || '_0.jpg' AS splash,
         '{base}/{version}/img/champion/' || id || '.png' AS icon, entry_pos
  FROM champion_feed WHERE version = '{version}'
)"""


def build_assets(base: str) -> str:
    return f"WITH {_assets(base)} SELECT id, name, splash, icon FROM assets"


def asset_index(base: str) -> str:
    return f"""WITH {_assets(base)}, keyed AS (
  SELECT id AS lookup_key, entry_pos, id, name, splash, icon FROM assets
  UNION ALL
  SELECT name, entry_pos, id, name, splash, icon FROM assets WHERE coalesce(name, '') <> ''
)
SELECT lookup_key, arg_max(id, entry_pos) AS id, arg_max(name, entry_pos) AS name,
       arg_max(splash, entry_pos) AS splash, arg_max(icon, entry_pos) AS icon
FROM keyed GROUP BY lookup_key"""


def export_assets_json(base: str) -> str:
    return f"""WITH {_assets(base)}
SELECT id AS key, id, name, splash, icon,
       CAST(row_number() OVER (ORDER BY entry_pos) - 1 AS INTEGER) AS pos
FROM assets"""


STREAM_DAILY_VOLUME = f"""
WITH newest AS (
  SELECT match_id, arg_max(coalesce(len(info.participants), 0), (ingested_at, coalesce(len(info.participants), 0))) AS n
  FROM match_records GROUP BY match_id
), days AS (SELECT DISTINCT match_id, {_DAY} AS day FROM match_records)
SELECT day, count(*)::BIGINT AS matches, sum(n)::BIGINT AS entries FROM days JOIN newest USING (match_id) GROUP BY day"""

STREAM_RECENT_HISTORY = f"""WITH {NEWEST_DELIVERIES},
firsts AS (
  SELECT * FROM newest_entries WHERE p.puuid IS NOT NULL AND first_pos = slot + 1
), capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY p.puuid ORDER BY match_ts DESC, match_id DESC) AS r FROM firsts
  ) WHERE r <= 50
)
SELECT p.puuid AS puuid, match_id, match_ts,
       p.riotIdGameName AS player_name, p.championName AS champion,
       NULLIF(p.teamPosition, '') AS role,
       CAST(CASE WHEN p.win THEN 1 ELSE 0 END AS INTEGER) AS win,
       p.kills AS kills, p.deaths AS deaths, p.assists AS assists,
       printf('%.2f', (p.kills + p.assists) / greatest(p.deaths, 1))::DOUBLE AS kda,
       p.totalDamageDealtToChampions AS damage_dealt, p.totalDamageTaken AS damage_taken,
       p.goldEarned AS gold, p.visionScore AS vision
FROM capped
WHERE p.riotIdGameName IS NOT NULL AND p.championName IS NOT NULL AND p.teamPosition IS NOT NULL
  AND p.win IS NOT NULL AND p.kills IS NOT NULL AND p.deaths IS NOT NULL AND p.assists IS NOT NULL
  AND p.totalDamageDealtToChampions IS NOT NULL AND p.totalDamageTaken IS NOT NULL
  AND p.goldEarned IS NOT NULL AND p.visionScore IS NOT NULL"""


HISTORY_CATALOG_MISSES = f"""WITH {HISTORY},
played AS (
  SELECT champion, count(*)::BIGINT AS games, count(DISTINCT puuid)::BIGINT AS players
  FROM history GROUP BY champion
)
SELECT p.champion, p.games, p.players,
       coalesce((SELECT list_sort(list(DISTINCT c.champion)) FROM champion_attrs c
                 WHERE regexp_replace(lower(c.champion), '[^a-z0-9]', '', 'g')
                     = regexp_replace(lower(p.champion), '[^a-z0-9]', '', 'g')), []::VARCHAR[]) AS repaired_by
FROM played p
WHERE p.champion NOT IN (SELECT champion FROM champion_attrs)"""


def _ranked_with_display(base: str) -> str:
    return f"""WITH {ENTRIES}, {HISTORY}, {FAVORITES}, {META}, {CANDIDATES}, {_scored(_EXACT, _EXACT)},
{_assets(base)}, asset_keys AS (
  SELECT lookup_key, arg_max(icon, entry_pos) AS icon, arg_max(splash, entry_pos) AS splash FROM (
    SELECT id AS lookup_key, entry_pos, icon, splash FROM assets
    UNION ALL
    SELECT name, entry_pos, icon, splash FROM assets WHERE coalesce(name, '') <> ''
  ) GROUP BY lookup_key
), ranked AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY puuid ORDER BY score DESC, champion ASC, role ASC) AS INTEGER) AS rank
    FROM final
  ) WHERE rank <= 3
), shown AS (
  SELECT r.puuid, r.rank, r.champion, r.role,
         printf('%.3f', r.win_rate)::DOUBLE AS win_rate, r.games,
         printf('%.4f', r.score)::DOUBLE AS score, r.tags, r.champ_difficulty AS difficulty,
         k.icon, k.splash
  FROM ranked r LEFT JOIN asset_keys k ON k.lookup_key = r.champion
)"""


def format_recommendations(base: str) -> str:
    return f"{_ranked_with_display(base)} SELECT * FROM shown"


def recommendation_tag_lists(base: str) -> str:
    return f"""{_ranked_with_display(base)}
SELECT puuid, rank,
       list_filter(list_transform(string_split(coalesce(tags, ''), ','),
                                  lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                   lambda x: x <> '') AS tag_list
FROM shown"""


def player_report(base: str) -> str:
    return f"""{_ranked_with_display(base)}, {RESOLVED}, {PROFILES},
status AS (
  SELECT r.*, CASE WHEN r.status <> 'ok' THEN r.status
                   WHEN r.puuid NOT IN (SELECT puuid FROM history) THEN 'no_history'
                   WHEN r.puuid NOT IN (SELECT puuid FROM profiles) THEN 'no_profile'
                   ELSE 'ok' END AS final_status
  FROM resolved r
), roles AS (
  SELECT puuid, list(role ORDER BY position) AS roles FROM favorites GROUP BY puuid
), recs AS (
  SELECT puuid, list(struct_pack(rank := rank, champion := champion, role := role, win_rate := win_rate,
                                 games := games, score := score, tags := tags, difficulty := difficulty,
                                 icon := icon, splash := splash) ORDER BY rank) AS recs
  FROM shown GROUP BY puuid
)
SELECT s.request_id, s.name, s.tag, s.final_status AS status,
       CASE WHEN s.final_status = 'ok' THEN coalesce(o.roles, []) ELSE []::VARCHAR[] END AS favorite_roles,
       CASE WHEN s.final_status IN ('ok', 'no_profile') THEN struct_pack(
         attack := printf('%.2f', p.attack)::DOUBLE, defense := printf('%.2f', p.defense)::DOUBLE,
         magic := printf('%.2f', p.magic)::DOUBLE, difficulty := printf('%.2f', p.difficulty)::DOUBLE,
         avg_kills := printf('%.1f', t.avg_kills)::DOUBLE, avg_assists := printf('%.1f', t.avg_assists)::DOUBLE,
         avg_vision := printf('%.1f', t.avg_vision)::DOUBLE) END AS profile,
       CASE WHEN s.final_status = 'ok' THEN coalesce(c.recs, []) ELSE [] END AS recommendations
FROM status s
LEFT JOIN roles o ON o.puuid = s.puuid
LEFT JOIN profiles p ON p.puuid = s.puuid
LEFT JOIN stats t ON t.puuid = s.puuid
LEFT JOIN recs c ON c.puuid = s.puuid"""


CHAMPION_NEIGHBORS = """
WITH items AS (
  SELECT *, row_number() OVER () AS item FROM champion_attrs
), pairs AS (
  SELECT a.item, a.champion, b.champion AS neighbor,
         sqrt((a.attack - b.attack) * (a.attack - b.attack) + (a.defense - b.defense) * (a.defense - b.defense)
              + (a.magic - b.magic) * (a.magic - b.magic)
              + (a.difficulty - b.difficulty) * (a.difficulty - b.difficulty)) AS dist,
         b.attack, b.defense, b.magic, b.difficulty
  FROM items a JOIN items b ON a.item <> b.item
)
SELECT champion, CAST(rank AS INTEGER) AS rank, neighbor, dist, 1.0 / (1.0 + dist) AS similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item ORDER BY dist, neighbor, attack, defense, magic, difficulty) AS rank
  FROM pairs
) WHERE rank <= 5"""

SIMILAR_PLAYERS = f"""WITH {HISTORY}, {PROFILES},
profile_pairs AS (
  SELECT a.puuid, b.puuid AS other,
         sqrt((a.attack - b.attack) * (a.attack - b.attack) + (a.defense - b.defense) * (a.defense - b.defense)
              + (a.magic - b.magic) * (a.magic - b.magic)
              + (a.difficulty - b.difficulty) * (a.difficulty - b.difficulty)) AS dist
  FROM profiles a JOIN profiles b ON a.puuid <> b.puuid
)
SELECT puuid, CAST(rank AS INTEGER) AS rank, other, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY dist, other) AS rank FROM profile_pairs
) WHERE rank <= 5"""


COUNTER_PICKS = f"""WITH {NEWEST_DELIVERIES},
lane_entries AS (
  SELECT match_id, p.teamPosition AS lane, p.teamId AS team_id, p.championName AS champion, p.win AS win
  FROM newest_entries
  WHERE p.teamPosition IN ('TOP', 'JUNGLE', 'MIDDLE', 'BOTTOM', 'UTILITY')
), duels AS (
  SELECT match_id, lane FROM lane_entries GROUP BY match_id, lane
  HAVING count(*) = 2 AND count(DISTINCT team_id) = 2 AND count(NULLIF(champion, '')) = 2
), sides AS (
  SELECT a.lane, a.champion, b.champion AS opponent, a.win
  FROM lane_entries a JOIN lane_entries b
    ON a.match_id = b.match_id AND a.lane = b.lane AND a.team_id <> b.team_id
  JOIN duels d ON d.match_id = a.match_id AND d.lane = a.lane
)
SELECT lane, champion, opponent, count(*)::BIGINT AS games, count(*) FILTER (WHERE win)::BIGINT AS wins,
       (count(*) FILTER (WHERE win) / count(*))::DOUBLE AS win_rate
FROM sides GROUP BY lane, champion, opponent HAVING count(*) >= 10"""

PLAYER_TREND = f"""WITH {HISTORY},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY match_ts DESC, match_id DESC) AS n FROM history
)
SELECT puuid,
       count(*) FILTER (WHERE n <= 10)::BIGINT AS recent_games,
       avg(win) FILTER (WHERE n <= 10)::DOUBLE AS recent_win_rate,
       avg(kda) FILTER (WHERE n <= 10)::DOUBLE AS recent_kda,
       count(*) FILTER (WHERE n > 10)::BIGINT AS earlier_games,
       avg(win) FILTER (WHERE n > 10)::DOUBLE AS earlier_win_rate,
       avg(kda) FILTER (WHERE n > 10)::DOUBLE AS earlier_kda,
       (avg(win) FILTER (WHERE n <= 10) - avg(win) FILTER (WHERE n > 10))::DOUBLE AS win_rate_change
FROM ranked GROUP BY puuid"""


META_SHIFT = f"""WITH {ENTRIES},
stats AS (
  SELECT CASE WHEN len(string_split(game_version, '.')) >= 2
              THEN string_split(game_version, '.')[1] || '.' || string_split(game_version, '.')[2] END AS patch,
         p.championName AS champion, p.individualPosition AS role,
         avg(CASE WHEN p.win THEN 1 ELSE 0 END)::DOUBLE AS win_rate,
         count(p.championName)::BIGINT AS games
  FROM entries GROUP BY 1, 2, 3
), shares AS (
  SELECT s.*, s.games / sum(s.games) OVER (PARTITION BY s.patch, s.role) AS pick_share FROM stats s
), kept AS (
  SELECT * FROM shares WHERE games > 100
), patches AS (
  SELECT patch, lag(patch) OVER (ORDER BY TRY_CAST(string_split(patch, '.')[1] AS INTEGER),
                                          TRY_CAST(string_split(patch, '.')[2] AS INTEGER)) AS previous_patch
  FROM (SELECT DISTINCT patch FROM kept
        WHERE TRY_CAST(string_split(patch, '.')[1] AS INTEGER) IS NOT NULL
          AND TRY_CAST(string_split(patch, '.')[2] AS INTEGER) IS NOT NULL)
)
SELECT c.champion, c.role, c.patch, o.previous_patch, c.games, c.win_rate,
       c.win_rate - b.win_rate AS win_rate_change, c.pick_share, c.pick_share - b.pick_share AS pick_share_change
FROM kept c JOIN patches o ON o.patch = c.patch
JOIN kept b ON b.patch = o.previous_patch AND b.champion = c.champion AND b.role IS NOT DISTINCT FROM c.role"""


CHAMPION_POOL = f"""WITH {HISTORY},
per_champion AS (SELECT puuid, champion, count(*) AS g FROM history GROUP BY puuid, champion)
SELECT puuid, count(*)::BIGINT AS champions, sum(g)::BIGINT AS games,
       arg_min(champion, struct_pack(n := -g, c := champion)) AS top_champion,
       (max(g) / sum(g))::DOUBLE AS top_share
FROM per_champion GROUP BY puuid"""

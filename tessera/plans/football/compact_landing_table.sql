-- Usable answers: a JSON object holding the endpoint's entity; newest usable one per endpoint and key.
WITH flagged AS (
  SELECT endpoint, request_key, fetched_at, body,
         coalesce(try(json_valid(body) AND json_type(body) = 'OBJECT' AND (
           (endpoint = 'competitions' AND json_type(body, '$.competitions') = 'ARRAY')
           OR (endpoint = 'teams' AND json_type(body, '$.teams') = 'ARRAY')
           OR (endpoint = 'competitions_teams' AND json_type(body, '$.competition') = 'OBJECT'
               AND json_type(body, '$.teams') = 'ARRAY'))), false) AS usable
  FROM api_responses
), newest AS (
  SELECT endpoint, request_key, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body
  FROM flagged WHERE usable GROUP BY endpoint, request_key
), comps AS (
  SELECT request_key, unnest(json_extract(body, '$.competitions[*]')) AS e FROM newest WHERE endpoint = 'competitions'
), comp_rows AS (
  SELECT TRY_CAST(e->>'$.id' AS BIGINT) AS competition_id, TRY_CAST(e->>'$.area.id' AS BIGINT) AS area_id,
         e->>'$.area.name' AS area_name, e->>'$.area.code' AS area_code, e->>'$.area.flag' AS area_flag,
         e->>'$.name' AS competition_name, e->>'$.code' AS competition_code, e->>'$.type' AS competition_type,
         e->>'$.emblem' AS competition_emblem, e->>'$.plan' AS competition_plan,
         TRY_CAST(e->>'$.currentSeason.id' AS BIGINT) AS season_id,
         TRY_CAST(e->>'$.currentSeason.startDate' AS DATE) AS season_start_date,
         TRY_CAST(e->>'$.currentSeason.endDate' AS DATE) AS season_end_date,
         TRY_CAST(e->>'$.currentSeason.currentMatchday' AS INTEGER) AS season_current_matchday
  FROM comps
), teams AS (
  SELECT request_key, fetched_at, unnest(json_extract(body, '$.teams[*]')) AS e FROM newest WHERE endpoint = 'teams'
), team_rows AS (
  SELECT TRY_CAST(e->>'$.id' AS BIGINT) AS team_id, e->>'$.name' AS team_name, e->>'$.shortName' AS team_short_name,
         e->>'$.tla' AS team_tla, e->>'$.crest' AS team_crest, e->>'$.address' AS team_address,
         e->>'$.website' AS team_website, TRY_CAST(e->>'$.founded' AS INTEGER) AS team_founded,
         e->>'$.clubColors' AS team_club_colors, e->>'$.venue' AS team_venue,
         TRY_CAST(e->>'$.lastUpdated' AS TIMESTAMPTZ) AS team_last_updated
  FROM teams
), rosters AS (
  SELECT request_key, fetched_at, body, TRY_CAST(body->>'$.competition.id' AS BIGINT) AS roster_competition,
         TRY_CAST(body->>'$.season.id' AS BIGINT) AS season_id,
         TRY_CAST(body->>'$.season.currentMatchday' AS INTEGER) AS matchday
  FROM newest WHERE endpoint = 'competitions_teams'
), listed AS (
  SELECT r.*, t.e, t.pos FROM rosters r,
         LATERAL (SELECT unnest(json_extract(r.body, '$.teams[*]')) AS e, generate_subscripts(json_extract(r.body, '$.teams[*]'), 1) AS pos) t
), membership AS (
  SELECT l.request_key, l.season_id, l.matchday, TRY_CAST(l.e->>'$.id' AS BIGINT) AS team_id,
         TRY_CAST(rc.c->>'$.id' AS BIGINT) AS competition_id, l.e->>'$.venue' AS venue,
         l.e->>'$.coach.name' AS coach_name, l.e->>'$.coach.nationality' AS coach_nationality
  FROM listed l, LATERAL (SELECT unnest(json_extract(l.e, '$.runningCompetitions[*]')) AS c) rc
  WHERE TRY_CAST(rc.c->>'$.id' AS BIGINT) = l.roster_competition
), base AS (
  SELECT m.competition_id, c.competition_name, m.season_id, m.matchday, m.team_id, t.team_name,
         m.coach_name, m.coach_nationality, m.venue, c.season_start_date, c.season_end_date
  FROM membership m JOIN comp_rows c ON c.competition_id = m.competition_id
                    JOIN team_rows t ON t.team_id = m.team_id
), team_metrics AS (
  SELECT competition_id, season_id, team_id, CAST(count(DISTINCT matchday) AS BIGINT) AS total_matchdays,
         CAST(count(*) AS BIGINT) AS total_participations, CAST(count(DISTINCT venue) AS BIGINT) AS unique_venues,
         max(season_end_date) AS last_season_date
  FROM base GROUP BY competition_id, season_id, team_id
), season_metrics AS (
  SELECT competition_id, season_id, CAST(count(DISTINCT team_id) AS BIGINT) AS total_teams,
         max(season_start_date) AS first_match_date, max(season_end_date) AS last_match_date
  FROM base GROUP BY competition_id, season_id
), fact AS (
  SELECT b.competition_id, b.competition_name, b.season_id, b.matchday, b.team_id, b.team_name, b.coach_name,
         b.coach_nationality, b.venue, CAST(tm.total_matchdays AS INTEGER) AS total_matchdays,
         CAST(tm.total_participations AS INTEGER) AS total_participations,
         CAST(tm.unique_venues AS INTEGER) AS unique_venues, CAST(sm.total_teams AS INTEGER) AS total_teams,
         sm.first_match_date, sm.last_match_date
  FROM base b
  LEFT JOIN team_metrics tm ON tm.competition_id = b.competition_id AND tm.season_id = b.season_id AND tm.team_id = b.team_id
  LEFT JOIN season_metrics sm ON sm.competition_id = b.competition_id AND sm.season_id = b.season_id
), violations AS (
  SELECT *, list_filter([
      CASE WHEN competition_id IS NULL OR season_id IS NULL OR matchday IS NULL OR team_id IS NULL THEN 'null_key' END,
      CASE WHEN team_name IS NULL THEN 'null_team_name' END,
      CASE WHEN coalesce(total_matchdays < 0 OR total_participations < 0 OR unique_venues < 0 OR total_teams < 0, false) THEN 'negative_metric' END,
      CASE WHEN coalesce(first_match_date > last_match_date, false) THEN 'reversed_dates' END], lambda x: x IS NOT NULL) AS violations
  FROM fact
)
SELECT endpoint, request_key, fetched_at, body FROM api_responses

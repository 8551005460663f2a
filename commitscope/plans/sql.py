"""Plain SQL statements of the queries whose result SQL can state directly.

They run on DuckDB (or Spark SQL) over the tables registered as views under
their names, and serve as independent checks of the DataFrame jobs.  Queries
that need the strict JSON decoder have no SQL statement here.
"""

# The commit log envelope as stored.
COMMIT_LOG_SQL = "SELECT seq, key, value FROM commit_records"

# The request lines as stored.
REQUEST_LINES_SQL = "SELECT seq, value FROM request_log"

# First record of each key among records with a key and a value.
FIRST_RECORD_PER_KEY_SQL = """
SELECT seq, key, value FROM (
  SELECT seq, key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM commit_records WHERE key IS NOT NULL AND value IS NOT NULL
) WHERE rn = 1
"""

# Distinct keys among records with a value.
DISTINCT_COMMIT_KEYS_SQL = """
SELECT CAST(count(DISTINCT key) AS BIGINT) AS total_commits
FROM commit_records WHERE key IS NOT NULL AND value IS NOT NULL
"""

# Running number of distinct keys at each key's first record.
RUNNING_DISTINCT_KEYS_SQL = """
SELECT seq, CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS total_commits FROM (
  SELECT seq, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM commit_records WHERE key IS NOT NULL AND value IS NOT NULL
) WHERE rn = 1
"""

# History rows with an author, as the six commit fields (UTC).
NORMALIZED_COMMITS_UTC_SQL = """
SELECT author_login AS author, commit_date AS local_date_time, sha,
       repo_language AS language, message, repo_name AS repository
FROM commit_search WHERE author_login IS NOT NULL
"""

# Commit dates with their UTC wall-clock time.
COMMIT_TIMES_UTC_SQL = """
SELECT sha, repo_full_name, commit_date, commit_date AS local_commit_date FROM commit_search
"""

# Committers by month of their first commit and month of activity.
COMMITTER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT author_login, CAST(date_trunc('month', author_date) AS DATE) AS month FROM commit_search WHERE author_login IS NOT NULL),
     firsts AS (SELECT author_login, min(month) AS cohort FROM months GROUP BY author_login),
     sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS committers, count(*) / any_value(size) AS retention
FROM months JOIN firsts USING (author_login) JOIN sizes USING (cohort) GROUP BY ALL
"""

# The fewest committers with half of a repository's commits, walked person by person.
REPOSITORY_BUS_FACTOR_SQL = """
WITH people AS (SELECT repo_full_name, author_login, count(DISTINCT sha) AS n FROM commit_search WHERE author_login IS NOT NULL GROUP BY ALL),
     walked AS (SELECT repo_full_name, row_number() OVER w AS place, sum(n) OVER w AS done, sum(n) OVER (PARTITION BY repo_full_name) AS total
                FROM people WINDOW w AS (PARTITION BY repo_full_name ORDER BY n DESC, author_login ROWS UNBOUNDED PRECEDING)),
     factors AS (SELECT repo_full_name, min(place) AS bus_factor FROM walked WHERE 2 * done >= total GROUP BY repo_full_name)
SELECT repo_full_name, count(DISTINCT sha) AS commits, count(DISTINCT author_login) AS committers,
       coalesce(any_value(bus_factor), 0) AS bus_factor, min(author_date) AS first_commit, max(author_date) AS last_commit
FROM commit_search LEFT JOIN factors USING (repo_full_name) GROUP BY repo_full_name
"""

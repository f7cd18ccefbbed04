"""Reference SQL (DuckDB dialect) for the person load modes."""

LOAD_REPLACE_PEOPLE_SQL = """
SELECT ID AS id, Name AS name, Age AS age, City AS city FROM people_batches
WHERE batch_id = (SELECT MIN(batch_id) FROM people_batches)"""

LOAD_APPEND_EVOLVE_PEOPLE_SQL = """
SELECT ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation FROM people_batches"""

LOAD_MERGE_PEOPLE_SQL = """
SELECT id, name, age, city, occupation FROM (
  SELECT ID AS id, Name AS name, Age AS age, City AS city, Occupation AS occupation,
    row_number() OVER (PARTITION BY ID ORDER BY batch_id DESC, Age DESC NULLS LAST, City DESC NULLS LAST,
                       Occupation DESC NULLS LAST, Name DESC NULLS LAST) AS rn
  FROM people_batches) WHERE rn = 1"""

PERSON_HISTORY_SQL = """
WITH stored AS (
  SELECT ID AS id, {'n': Name, 'a': Age, 'c': City, 'o': Occupation} AS r, batch_id FROM people_batches
  QUALIFY row_number() OVER (PARTITION BY ID, batch_id ORDER BY Age DESC NULLS LAST, City DESC NULLS LAST,
                             Occupation DESC NULLS LAST, Name DESC NULLS LAST) = 1),
changed AS (
  SELECT *, lag(batch_id) OVER w AS before, lag(r) OVER w AS old FROM stored WINDOW w AS (PARTITION BY id ORDER BY batch_id))
SELECT id, r.n AS name, r.a AS age, r.c AS city, r.o AS occupation, batch_id AS valid_from,
  lead(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS valid_to
FROM changed WHERE before IS NULL OR r.n IS DISTINCT FROM old.n OR r.a IS DISTINCT FROM old.a
  OR r.c IS DISTINCT FROM old.c OR r.o IS DISTINCT FROM old.o"""

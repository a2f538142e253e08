WITH entries AS (SELECT * FROM register_entries WHERE ipp IS NOT NULL)
SELECT ipp, 'no_principal' AS issue FROM entries
GROUP BY ipp HAVING bool_or(retired) AND NOT bool_or(retiring)
UNION SELECT ipp, 'several_principals' FROM entries WHERE retiring
GROUP BY ipp HAVING count(DISTINCT principal) > 1
UNION SELECT ipp, 'mixed_status' FROM entries GROUP BY ipp HAVING count(DISTINCT retiring) = 2
UNION SELECT ipp, 'own_principal' FROM entries WHERE retiring AND principal = ipp
UNION SELECT ipp, 'unknown_principal' FROM entries
WHERE retiring AND principal NOT IN (SELECT ipp FROM entries)
UNION SELECT ipp, 'retired_principal' FROM entries
WHERE retiring AND principal <> ipp AND principal IN (SELECT ipp FROM entries WHERE retiring)
UNION SELECT ipp, 'ignored_principal' FROM entries WHERE principal IS NOT NULL AND NOT retired

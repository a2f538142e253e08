SELECT DISTINCT code_postal AS code, titled(ville) AS town FROM postal_directory

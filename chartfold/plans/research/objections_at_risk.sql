WITH members AS (
    SELECT
        c.ipp, cluster_id, cluster_size, coalesce(root_ipp, c.ipp) AS root,
        research_opposition, collection_date
    FROM identity_clusters c
    LEFT JOIN resolve_identifier_chains USING (ipp)
    LEFT JOIN latest_opposition ON canonical_ipp = c.ipp
)
SELECT
    p.canonical_ipp, other.ipp AS objecting_ipp, other.collection_date, own.cluster_size,
    if(other.root = own.root, 'chain', 'cluster') AS tie
FROM numbered_patients p
JOIN members own ON own.ipp = p.canonical_ipp
JOIN members other ON other.cluster_id = own.cluster_id AND other.research_opposition
WHERE own.research_opposition IS NULL OR NOT own.research_opposition
    AND (own.collection_date IS NULL OR own.collection_date <= other.collection_date)
QUALIFY row_number() OVER (
    PARTITION BY p.canonical_ipp ORDER BY tie, other.collection_date DESC NULLS LAST, other.ipp
) = 1

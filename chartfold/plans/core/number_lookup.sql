SELECT ipp, canonical_ipp FROM identity_map WHERE ipp IS NOT NULL

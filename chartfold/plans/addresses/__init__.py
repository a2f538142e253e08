"""Patient addresses: locality validation, spelling variants, households and address history."""

"""Identity resolution: retirement chains, duplicate patient detection and record survivorship."""

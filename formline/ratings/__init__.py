"""Team strength ratings computed from match results only."""

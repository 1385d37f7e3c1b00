"""Core plans that transform games and stat lines into box scores, match results and dashboard panels."""

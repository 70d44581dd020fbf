"""Named jobs: each reads the application's tables from a folder and returns
the result DataFrame of one report or statistics job."""

"""Jobs, named reports over a table folder, SQL views and session helpers."""

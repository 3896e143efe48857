"""Reading and writing data: stored tables, landed CSV lines and files, CSV exports, storage listings."""

"""Command line: ``python -m marketstar {reports,publish,publish-landing,ingest,warehouse} ...``."""

from marketstar.jobs import main

main()

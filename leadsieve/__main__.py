"""CLI entry point for ``python -m leadsieve`` and ``spark-submit``."""

from leadsieve.cli import main

raise SystemExit(main())

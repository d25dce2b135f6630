"""Entry point for ``python -m tabforge``."""

from tabforge.cli import main

raise SystemExit(main())

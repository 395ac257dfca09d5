"""Entry point for `python -m fleetzones` and for `spark-submit`."""

from fleetzones.cli.commands import main

main()

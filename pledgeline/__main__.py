"""Run the CLI with ``python -m pledgeline``."""

from pledgeline.cli import main

if __name__ == "__main__":
    main()

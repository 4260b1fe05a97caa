"""CLI entry point: `python -m forecourt JOB --data FOLDER`."""

from forecourt.cli import main

if __name__ == "__main__":
    main()

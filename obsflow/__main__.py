import sys

from obsflow.cli import main

sys.exit(main())

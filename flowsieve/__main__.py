import sys

from flowsieve.cli import main

sys.exit(main())

import sys

from lauter.cli import main

sys.exit(main())

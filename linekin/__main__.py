import sys

from linekin.cli import main

sys.exit(main())

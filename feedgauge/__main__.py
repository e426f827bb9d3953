from feedgauge.cli import main

main()

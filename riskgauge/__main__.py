from riskgauge.cli import main

main()

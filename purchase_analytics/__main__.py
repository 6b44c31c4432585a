from purchase_analytics.cli import main

main()

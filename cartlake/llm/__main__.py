from cartlake.llm.cli import main

main()
